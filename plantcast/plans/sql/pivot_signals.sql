-- Clean readings pivoted to one row per machine and second, one hours column per state.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
)
SELECT machine_id, event_time,
    max(value_ms) FILTER (WHERE tag_name = 'serial_production') / 3600000.0 AS serial_production,
    max(value_ms) FILTER (WHERE tag_name = 'program_running') / 3600000.0 AS program_running,
    max(value_ms) FILTER (WHERE tag_name = 'warm_up') / 3600000.0 AS warm_up,
    max(value_ms) FILTER (WHERE tag_name = 'program_tryout') / 3600000.0 AS program_tryout,
    max(value_ms) FILTER (WHERE tag_name = 'manual_mode') / 3600000.0 AS manual_mode,
    max(value_ms) FILTER (WHERE tag_name = 'powered_on') / 3600000.0 AS powered_on,
    max(value_ms) FILTER (WHERE tag_name = 'setup') / 3600000.0 AS setup,
    max(value_ms) FILTER (WHERE tag_name = 'quality_check') / 3600000.0 AS quality_check,
    max(value_ms) FILTER (WHERE tag_name = 'scheduled_break') / 3600000.0 AS scheduled_break,
    max(value_ms) FILTER (WHERE tag_name = 'cleaning') / 3600000.0 AS cleaning,
    max(value_ms) FILTER (WHERE tag_name = 'service') / 3600000.0 AS service,
    max(value_ms) FILTER (WHERE tag_name = 'no_workpiece') / 3600000.0 AS no_workpiece,
    max(value_ms) FILTER (WHERE tag_name = 'no_program') / 3600000.0 AS no_program,
    max(value_ms) FILTER (WHERE tag_name = 'no_tool') / 3600000.0 AS no_tool,
    max(value_ms) FILTER (WHERE tag_name = 'no_drawing') / 3600000.0 AS no_drawing,
    max(value_ms) FILTER (WHERE tag_name = 'repair') / 3600000.0 AS repair,
    max(value_ms) FILTER (WHERE tag_name = 'breakdown') / 3600000.0 AS breakdown,
    max(value_ms) FILTER (WHERE tag_name = 'emergency_stop') / 3600000.0 AS emergency_stop,
    max(value_ms) FILTER (WHERE tag_name = 'powered_off') / 3600000.0 AS powered_off,
    max(value_ms) FILTER (WHERE tag_name = 'performance') / 3600000.0 AS performance,
    max(value_ms) FILTER (WHERE tag_name = 'availability') / 3600000.0 AS availability,
    max(value_ms) FILTER (WHERE tag_name = 'coolant_low') / 3600000.0 AS coolant_low,
    max(value_ms) FILTER (WHERE tag_name = 'operator_absent') / 3600000.0 AS operator_absent
FROM clean GROUP BY machine_id, event_time
