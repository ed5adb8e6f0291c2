-- Per machine: rows, replayed rows, superseded candidates and kept clean rows.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
),
cand AS (
    SELECT machine_id, count(DISTINCT seq) AS candidates FROM state_readings
    WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags) GROUP BY 1
),
kept AS (SELECT machine_id, count(*) AS kept_rows FROM clean GROUP BY 1),
base AS (SELECT machine_id, count(*) AS rows, count(DISTINCT seq) AS d FROM state_readings GROUP BY 1)
SELECT b.machine_id, b.rows, b.rows - b.d AS replayed_rows,
    coalesce(c.candidates, 0) - coalesce(k.kept_rows, 0) AS superseded_rows,
    coalesce(k.kept_rows, 0) AS kept_rows
FROM base b LEFT JOIN cand c USING (machine_id) LEFT JOIN kept k USING (machine_id)
