-- Daily OEE per machine from all readings known after each landing batch, batch by batch.
WITH landed AS (
    SELECT machine_id, CAST(event_time AS DATE) AS day, tag_name,
        date_trunc('second', event_time) AS event_time, value_ms, seq, batch_id
    FROM state_readings
    WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
),
versions AS (
    SELECT machine_id, day, batch_id,
        CAST(row_number() OVER (PARTITION BY machine_id, day ORDER BY batch_id) AS INTEGER) AS version
    FROM (SELECT DISTINCT machine_id, day, batch_id FROM landed)
),
known AS (
    SELECT v.machine_id, v.day, v.batch_id, v.version, r.tag_name, r.event_time, arg_max(r.value_ms, r.seq) AS value_ms
    FROM versions AS v
    JOIN landed AS r
        ON r.machine_id IS NOT DISTINCT FROM v.machine_id AND r.day = v.day AND r.batch_id <= v.batch_id
    GROUP BY ALL
),
daily AS (
    SELECT machine_id, day, batch_id, version,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running')), 0) / 3600000.0 AS productive_hours,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on')), 0) / 3600000.0 AS operating_hours,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on', 'setup', 'quality_check',
            'scheduled_break', 'cleaning', 'service', 'no_workpiece', 'no_program', 'no_tool',
            'no_drawing', 'repair', 'breakdown', 'emergency_stop')), 0) / 3600000.0 AS planned_hours
    FROM known GROUP BY ALL
)
SELECT machine_id, day, batch_id, version, productive_hours, operating_hours, planned_hours,
    CASE WHEN operating_hours = 0 OR planned_hours = 0 THEN NULL
         ELSE (operating_hours / planned_hours) * (productive_hours / operating_hours) * 0.95 END AS oee
FROM daily
