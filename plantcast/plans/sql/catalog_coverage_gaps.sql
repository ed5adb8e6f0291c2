-- Catalog machine and tag pairs without any clean reading.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
)
SELECT m.machine_id, t.tag_id, t.tag_name, t.tag_pos
FROM machines m CROSS JOIN tags t
WHERE NOT EXISTS (
    SELECT 1 FROM clean c WHERE c.machine_id = m.machine_id AND c.tag_name = t.tag_name
)
