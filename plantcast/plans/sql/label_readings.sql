-- Clean readings with machine name, tag id and position, in hours.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
)
SELECT c.machine_id, m.machine_name, t.tag_id, c.tag_name, t.tag_pos, c.event_time,
    c.value_ms / 3600000.0 AS hours
FROM clean c
LEFT JOIN machines m USING (machine_id)
JOIN tags t USING (tag_name)
