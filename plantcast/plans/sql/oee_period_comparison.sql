-- OEE per machine from 2026-04-01 to 2026-06-30 against the 91 days before.
WITH clean AS (
    SELECT machine_id, tag_name, date_trunc('second', event_time) AS reading_second, arg_max(value_ms, seq) / 3600000.0 AS hours
    FROM state_readings
    WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
        AND CAST(event_time AS DATE) BETWEEN DATE '2025-12-31' AND DATE '2026-06-30'
    GROUP BY ALL
),
sums AS (
    SELECT machine_id, reading_second >= DATE '2026-04-01' AS chosen,
        coalesce(sum(hours) FILTER (WHERE tag_name IN ('serial_production', 'program_running')), 0) AS productive,
        coalesce(sum(hours) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on')), 0) AS operating,
        coalesce(sum(hours) FILTER (WHERE tag_name IN (
        'serial_production', 'program_running', 'warm_up', 'program_tryout', 'manual_mode', 'powered_on',
        'setup', 'quality_check', 'scheduled_break', 'cleaning', 'service', 'no_workpiece',
        'no_program', 'no_tool', 'no_drawing', 'repair', 'breakdown', 'emergency_stop')), 0) AS planned
    FROM clean GROUP BY ALL
),
judged AS (
    SELECT *, operating / nullif(planned, 0) * (productive / nullif(operating, 0)) * 0.95 AS oee FROM sums
),
machines_seen AS (SELECT DISTINCT machine_id FROM judged)
SELECT s.machine_id, coalesce(c.planned, 0) AS planned_hours, c.oee AS oee,
    coalesce(p.planned, 0) AS previous_planned_hours, p.oee AS previous_oee, c.oee - p.oee AS change
FROM machines_seen s
LEFT JOIN judged c ON c.machine_id IS NOT DISTINCT FROM s.machine_id AND c.chosen
LEFT JOIN judged p ON p.machine_id IS NOT DISTINCT FROM s.machine_id AND NOT p.chosen
