-- Fitness of the two catalogs to drive an ingest.
SELECT 'machines' AS catalog, count(*) AS rows, count(*) FILTER (WHERE machine_id IS NULL) AS null_ids,
    count(machine_id) - count(DISTINCT machine_id) AS repeated_ids,
    count(machine_name) - count(DISTINCT machine_name) AS repeated_names,
    (count(*) FILTER (WHERE machine_id IS NULL) = 0 AND count(machine_id) = count(DISTINCT machine_id)) AS valid
FROM machines
UNION ALL
SELECT 'tags', count(*), count(*) FILTER (WHERE tag_id IS NULL),
    count(tag_id) - count(DISTINCT tag_id),
    count(tag_name) - count(DISTINCT tag_name),
    (count(*) FILTER (WHERE tag_id IS NULL) = 0 AND count(tag_id) = count(DISTINCT tag_id)
     AND count(tag_name) = count(DISTINCT tag_name) AND count(*) FILTER (WHERE tag_pos IS NULL) = 0)
FROM tags
