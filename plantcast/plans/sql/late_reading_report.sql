-- Per landing batch: rows, rows more than a day late, worst lateness, oldest event day.
WITH u AS (SELECT DISTINCT ON (seq) * FROM state_readings)
SELECT batch_id, count(*) AS rows,
    count(*) FILTER (WHERE CAST(landed_at AS DATE) - CAST(event_time AS DATE) > 1) AS late_rows,
    CAST(max(CAST(landed_at AS DATE) - CAST(event_time AS DATE)) AS INTEGER) AS max_lateness_days,
    min(CAST(event_time AS DATE)) AS oldest_event_day
FROM u GROUP BY 1
