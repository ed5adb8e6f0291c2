-- Fixed days off for every year of the sheet plus listed days of those years.
WITH days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM state_sheet),
years AS (SELECT DISTINCT year(day) AS y FROM days),
fixed(m, dd) AS (VALUES (1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (1, 6), (1, 7), (1, 8), (2, 23), (3, 8),
    (5, 1), (5, 9), (6, 12), (11, 4)),
calendar AS (
    SELECT make_date(y, m, dd) AS day FROM years, fixed
    UNION
    SELECT day FROM holidays WHERE year(day) IN (SELECT y FROM years)
)
SELECT DISTINCT day FROM calendar
