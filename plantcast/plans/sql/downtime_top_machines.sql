-- Ten machines with the most repair, breakdown and emergency-stop hours.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
),
d AS (
    SELECT machine_id, sum(value_ms) / 3600000.0 AS downtime_hours
    FROM clean WHERE tag_name IN ('repair', 'breakdown', 'emergency_stop') GROUP BY 1
),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY downtime_hours DESC, machine_id) AS INTEGER) AS rank,
        machine_id, downtime_hours
    FROM d
)
SELECT r.rank, r.machine_id, m.machine_name, r.downtime_hours
FROM r LEFT JOIN machines m USING (machine_id)
WHERE r.rank <= 10
