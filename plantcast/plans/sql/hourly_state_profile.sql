-- Hours per state and hour of day over clean readings, and the hour's share of the state.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
),
h AS (
    SELECT tag_name, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS readings,
        sum(value_ms) / 3600000.0 AS hours
    FROM clean GROUP BY 1, 2
)
SELECT tag_name, hour, readings, hours,
    CASE WHEN sum(hours) OVER (PARTITION BY tag_name) = 0 THEN NULL
         ELSE hours / sum(hours) OVER (PARTITION BY tag_name) END AS share
FROM h
