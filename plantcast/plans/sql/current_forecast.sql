-- Per series, the rows of its latest committed run, each date once.
WITH committed AS (
    SELECT run_id, machine_id, forecast_date, max(oee) AS oee
    FROM forecast_history WHERE run_id IN (SELECT run_id FROM forecast_runs)
    GROUP BY run_id, machine_id, forecast_date
),
latest AS (SELECT machine_id, max(run_id) AS run_id FROM committed GROUP BY machine_id),
cur AS (
    SELECT c.machine_id, c.run_id, c.forecast_date, c.oee
    FROM committed c JOIN latest l ON c.machine_id IS NOT DISTINCT FROM l.machine_id AND c.run_id = l.run_id
)
SELECT machine_id, run_id, forecast_date, oee FROM cur
