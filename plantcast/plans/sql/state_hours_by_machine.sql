-- Hours per machine and state, and the state's share of the machine's hours.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
),
s AS (
    SELECT machine_id, tag_name, count(*) AS readings, sum(value_ms) / 3600000.0 AS hours
    FROM clean GROUP BY 1, 2
)
SELECT machine_id, tag_name, readings, hours,
    CASE WHEN sum(hours) OVER (PARTITION BY machine_id) = 0 THEN NULL
         ELSE hours / sum(hours) OVER (PARTITION BY machine_id) END AS share
FROM s
