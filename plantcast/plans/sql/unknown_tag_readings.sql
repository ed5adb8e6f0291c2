-- State names outside the catalog, with the catalog name they likely mean.
WITH u AS (SELECT DISTINCT ON (seq) * FROM state_readings),
x AS (
    SELECT tag_name, count(*) AS rows, count(DISTINCT machine_id) AS machines
    FROM u WHERE tag_name NOT IN (SELECT tag_name FROM tags) GROUP BY 1
)
SELECT x.tag_name, x.rows, x.machines, t.tag_name AS suggested
FROM x LEFT JOIN tags t
  ON t.tag_name = regexp_replace(lower(regexp_replace(x.tag_name, '^\s+|\s+$', '', 'g')), '\s+', '_', 'g')
