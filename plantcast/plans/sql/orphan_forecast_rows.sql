-- Runs with a publishing fault: uncommitted, empty, or with repeated rows.
WITH per_date AS (
    SELECT run_id, machine_id, forecast_date, count(*) AS n FROM forecast_history GROUP BY ALL
),
per_run AS (SELECT run_id, sum(n) AS rows, max(n) > 1 AS dup FROM per_date GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM forecast_runs),
j AS (
    SELECT coalesce(p.run_id, r.run_id) AS run_id, p.rows, p.dup, r.run_id IS NOT NULL AS committed
    FROM per_run p FULL OUTER JOIN runs r ON p.run_id = r.run_id
)
SELECT run_id,
    CASE WHEN NOT committed THEN 'uncommitted' WHEN rows IS NULL THEN 'empty' WHEN dup THEN 'duplicated' END AS status,
    CAST(coalesce(rows, 0) AS BIGINT) AS rows
FROM j
WHERE NOT committed OR rows IS NULL OR dup
