-- Mean absolute error and bias of committed forecasts per series and lead time.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
), committed AS (
    SELECT run_id, machine_id, forecast_date, max(oee) AS oee
    FROM forecast_history WHERE run_id IN (SELECT run_id FROM forecast_runs)
    GROUP BY run_id, machine_id, forecast_date
),
daily AS (
    SELECT machine_id, CAST(event_time AS DATE) AS day,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running')), 0) / 3600000.0 AS pr,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on')), 0) / 3600000.0 AS op,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on', 'setup', 'quality_check',
            'scheduled_break', 'cleaning', 'service', 'no_workpiece', 'no_program', 'no_tool',
            'no_drawing', 'repair', 'breakdown', 'emergency_stop')), 0) / 3600000.0 AS pl
    FROM clean GROUP BY GROUPING SETS ((machine_id, day), (day))
),
actual AS (
    SELECT machine_id, day, CASE WHEN op = 0 OR pl = 0 THEN NULL ELSE (op / pl) * (pr / op) * 0.95 END AS oee
    FROM daily
),
compared AS (
    SELECT c.run_id, c.machine_id, c.forecast_date,
    CAST(c.forecast_date - CAST(r.created_at AS DATE) AS INTEGER) AS lead_days,
    c.oee AS forecast_oee, a.oee AS actual_oee, abs(c.oee - a.oee) AS abs_error
FROM committed c
JOIN forecast_runs r USING (run_id)
JOIN actual a ON a.machine_id IS NOT DISTINCT FROM c.machine_id AND a.day = c.forecast_date
WHERE a.oee IS NOT NULL
)
SELECT machine_id, lead_days, count(*) AS forecasts, avg(abs_error) AS mae,
    avg(forecast_oee - actual_oee) AS bias
FROM compared GROUP BY machine_id, lead_days
