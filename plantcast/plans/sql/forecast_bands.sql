-- Current forecasts with bounds from the errors of earlier ones, by lead week.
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
latest AS (SELECT machine_id, max(run_id) AS run_id FROM committed GROUP BY machine_id),
past AS (
    SELECT c.machine_id, CAST(floor((c.forecast_date - CAST(r.created_at AS DATE)) / 7.0) AS INTEGER) AS week,
        count(*) AS n, quantile_cont(a.oee - c.oee, 0.1) AS low, quantile_cont(a.oee - c.oee, 0.9) AS high
    FROM committed c
    JOIN forecast_runs r USING (run_id)
    JOIN latest l ON l.machine_id IS NOT DISTINCT FROM c.machine_id AND c.run_id < l.run_id
    JOIN actual a ON a.machine_id IS NOT DISTINCT FROM c.machine_id AND a.day = c.forecast_date
    WHERE a.oee IS NOT NULL
    GROUP BY c.machine_id, week
),
cur AS (
    SELECT c.machine_id, c.forecast_date, CAST(c.forecast_date - CAST(r.created_at AS DATE) AS INTEGER) AS lead_days, c.oee
    FROM committed c
    JOIN latest l ON c.machine_id IS NOT DISTINCT FROM l.machine_id AND c.run_id = l.run_id
    JOIN forecast_runs r ON r.run_id = c.run_id
),
used AS (
    SELECT c.machine_id, c.forecast_date, max(p.week) AS week
    FROM cur c JOIN past p ON p.machine_id IS NOT DISTINCT FROM c.machine_id AND p.week <= floor(c.lead_days / 7.0)
    GROUP BY c.machine_id, c.forecast_date
)
SELECT c.machine_id, c.forecast_date, c.lead_days, c.oee, coalesce(p.n, 0) AS n_errors, c.oee + p.low AS low, c.oee + p.high AS high
FROM cur c
LEFT JOIN used u ON u.machine_id IS NOT DISTINCT FROM c.machine_id AND u.forecast_date = c.forecast_date
LEFT JOIN past p ON p.machine_id IS NOT DISTINCT FROM c.machine_id AND p.week = u.week
