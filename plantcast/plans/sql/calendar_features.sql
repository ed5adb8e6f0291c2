-- Calendar parts of every day of the plant daily table.
WITH days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM state_sheet)
SELECT day, CAST((dayofweek(day) + 6) % 7 AS INTEGER) AS day_of_week, CAST(month(day) AS INTEGER) AS month,
    CAST(quarter(day) AS INTEGER) AS quarter, CAST(dayofyear(day) AS INTEGER) AS day_of_year,
    CAST(weekofyear(day) AS INTEGER) AS week_of_year,
    CAST(CASE WHEN (dayofweek(day) + 6) % 7 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM days
