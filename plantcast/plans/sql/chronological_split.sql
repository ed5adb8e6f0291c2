-- First 80% (floored) of each machine's complete rows train, the rest test.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
), daily AS (
    SELECT machine_id, CAST(event_time AS DATE) AS day,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running')), 0) / 3600000.0 AS pr,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on')), 0) / 3600000.0 AS op,
        coalesce(sum(value_ms) FILTER (WHERE tag_name IN ('serial_production', 'program_running',
            'warm_up', 'program_tryout', 'manual_mode', 'powered_on', 'setup', 'quality_check',
            'scheduled_break', 'cleaning', 'service', 'no_workpiece', 'no_program', 'no_tool',
            'no_drawing', 'repair', 'breakdown', 'emergency_stop')), 0) / 3600000.0 AS pl
    FROM clean GROUP BY 1, 2
),
d AS (
    SELECT machine_id, day,
        CASE WHEN op = 0 OR pl = 0 THEN NULL ELSE (op / pl) * (pr / op) * 0.95 END AS oee
    FROM daily
), feats AS (
    SELECT machine_id, day, oee,
        lag(oee, 1) OVER w AS oee_lag_1, lag(oee, 7) OVER w AS oee_lag_7,
        lag(oee, 14) OVER w AS oee_lag_14, lag(oee, 30) OVER w AS oee_lag_30,
        lag(oee, 60) OVER w AS oee_lag_60,
        CASE WHEN count(oee) OVER w7 = 7 THEN avg(oee) OVER w7 END AS oee_mean_7,
        CASE WHEN count(oee) OVER w7 = 7 THEN stddev_samp(oee) OVER w7 END AS oee_std_7,
        CASE WHEN count(oee) OVER w14 = 14 THEN avg(oee) OVER w14 END AS oee_mean_14,
        CASE WHEN count(oee) OVER w14 = 14 THEN stddev_samp(oee) OVER w14 END AS oee_std_14,
        CASE WHEN count(oee) OVER w30 = 30 THEN avg(oee) OVER w30 END AS oee_mean_30,
        CASE WHEN count(oee) OVER w30 = 30 THEN stddev_samp(oee) OVER w30 END AS oee_std_30,
        CASE WHEN count(oee) OVER w60 = 60 THEN avg(oee) OVER w60 END AS oee_mean_60,
        CASE WHEN count(oee) OVER w60 = 60 THEN stddev_samp(oee) OVER w60 END AS oee_std_60
    FROM d
    WINDOW w AS (PARTITION BY machine_id ORDER BY day),
        w7 AS (PARTITION BY machine_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
        w14 AS (PARTITION BY machine_id ORDER BY day ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
        w30 AS (PARTITION BY machine_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
        w60 AS (PARTITION BY machine_id ORDER BY day ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
complete AS (
    SELECT * FROM feats
    WHERE oee IS NOT NULL AND oee_lag_1 IS NOT NULL AND oee_lag_7 IS NOT NULL
      AND oee_lag_14 IS NOT NULL AND oee_lag_30 IS NOT NULL AND oee_lag_60 IS NOT NULL
      AND oee_mean_7 IS NOT NULL AND oee_std_7 IS NOT NULL AND oee_mean_14 IS NOT NULL
      AND oee_std_14 IS NOT NULL AND oee_mean_30 IS NOT NULL AND oee_std_30 IS NOT NULL
      AND oee_mean_60 IS NOT NULL AND oee_std_60 IS NOT NULL
),
split AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY machine_id ORDER BY day) AS INTEGER) AS row_number,
        CASE WHEN row_number() OVER (PARTITION BY machine_id ORDER BY day)
                  <= floor(count(*) OVER (PARTITION BY machine_id) * 0.8) THEN 'train' ELSE 'test' END AS split
    FROM complete
)
SELECT machine_id, day, row_number, split FROM split
