-- Plant-wide daily bucket hours and OEE from clean readings.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
),
daily AS (
    SELECT CAST(event_time AS DATE) AS day,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running')), 0) / 3600000.0 AS productive_hours,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on')), 0) / 3600000.0 AS operating_hours,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on', 'setup', 'quality_check',
            'scheduled_break', 'cleaning', 'service', 'no_workpiece', 'no_program', 'no_tool',
            'no_drawing', 'repair', 'breakdown', 'emergency_stop')), 0) / 3600000.0 AS planned_hours
    FROM clean GROUP BY 1
)
SELECT day, productive_hours, operating_hours, planned_hours,
    CASE WHEN operating_hours = 0 OR planned_hours = 0 THEN NULL
         ELSE (operating_hours / planned_hours) * (productive_hours / operating_hours) * 0.95 END AS oee
FROM daily
