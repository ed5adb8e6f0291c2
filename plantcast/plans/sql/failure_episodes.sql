-- Unbroken runs of failure hours: hours less their rank are constant within a run.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
),
hourly AS (
    SELECT machine_id, date_trunc('hour', event_time) AS hour,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('repair', 'breakdown', 'emergency_stop')), 0) AS failure_ms,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on')), 0) AS running_ms
    FROM clean GROUP BY 1, 2
),
runs AS (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY machine_id ORDER BY hour)) AS run
    FROM hourly WHERE failure_ms > 0
),
episodes AS (
    SELECT machine_id, min(hour) AS started_at, max(hour) + to_hours(1) AS ended_at,
        CAST(count(*) AS INTEGER) AS clock_hours, sum(failure_ms) / 3600000.0 AS failure_hours
    FROM runs GROUP BY machine_id, run
),
gaps AS (
    SELECT *, lag(ended_at) OVER (PARTITION BY machine_id ORDER BY started_at) AS free_from FROM episodes
)
SELECT machine_id, started_at, ended_at, clock_hours, failure_hours,
    CASE WHEN free_from IS NOT NULL THEN coalesce((
        SELECT sum(running_ms) / 3600000.0 FROM hourly AS h
        WHERE h.machine_id IS NOT DISTINCT FROM g.machine_id AND h.hour >= g.free_from AND h.hour < g.started_at
    ), 0) END AS running_hours_before
FROM gaps AS g
