-- Missing, negative and over-an-hour values per machine and state name as written.
WITH u AS (SELECT DISTINCT ON (seq) * FROM state_readings),
g AS (
    SELECT machine_id, tag_name,
        count(*) FILTER (WHERE value_ms IS NULL) AS missing,
        count(*) FILTER (WHERE value_ms < 0) AS negative,
        count(*) FILTER (WHERE value_ms > 3600000) AS over_hour
    FROM u GROUP BY 1, 2
)
SELECT * FROM g WHERE missing + negative + over_hour > 0
