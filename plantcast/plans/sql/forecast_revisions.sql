-- How each series' forecast of a date moved across committed runs.
WITH committed AS (
    SELECT run_id, machine_id, forecast_date, max(oee) AS oee
    FROM forecast_history WHERE run_id IN (SELECT run_id FROM forecast_runs)
    GROUP BY run_id, machine_id, forecast_date
)
SELECT machine_id, forecast_date, count(*) AS runs, arg_min(oee, run_id) AS first_oee,
    arg_max(oee, run_id) AS last_oee, max(oee) - min(oee) AS spread
FROM committed GROUP BY machine_id, forecast_date
