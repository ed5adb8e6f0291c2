-- State hours of the machine sheet against clean readings, per machine, day and state.
WITH clean AS (
    SELECT machine_id, tag_name, event_time, arg_max(value_ms, seq) AS value_ms, max(seq) AS seq
    FROM (
        SELECT machine_id, tag_name, date_trunc('second', event_time) AS event_time, value_ms, seq
        FROM state_readings
        WHERE value_ms IS NOT NULL AND tag_name IN (SELECT tag_name FROM tags)
    ) AS r
    GROUP BY machine_id, tag_name, event_time
),
sheet AS (
    SELECT machine_id, CAST(event_time AS DATE) AS day, tag_name, sum(hours) AS hours
    FROM (UNPIVOT machine_sheet ON COLUMNS(* EXCLUDE (machine_id, event_time)) INTO NAME tag_name VALUE hours)
    WHERE NOT isnan(hours) AND hours <> 0
        AND tag_name IN (SELECT tag_name FROM tags) AND tag_name NOT IN ('performance', 'availability')
    GROUP BY ALL
),
readings AS (
    SELECT machine_id, CAST(event_time AS DATE) AS day, tag_name, sum(value_ms) / 3600000.0 AS hours
    FROM clean WHERE tag_name NOT IN ('performance', 'availability') GROUP BY ALL
),
sheet_days AS (SELECT DISTINCT machine_id, CAST(event_time AS DATE) AS day, 1 AS held FROM machine_sheet),
reading_days AS (SELECT DISTINCT machine_id, CAST(event_time AS DATE) AS day, 1 AS held FROM clean),
keys AS (
    SELECT machine_id, day, tag_name FROM sheet UNION SELECT machine_id, day, tag_name FROM readings
)
SELECT k.machine_id, k.day, k.tag_name,
    CASE WHEN sd.held = 1 THEN coalesce(s.hours, 0) END AS sheet_hours,
    CASE WHEN rd.held = 1 THEN coalesce(r.hours, 0) END AS reading_hours,
    CASE WHEN abs(coalesce(s.hours, 0) - coalesce(r.hours, 0)) < 0.0001 THEN 0.0
         ELSE coalesce(s.hours, 0) - coalesce(r.hours, 0) END AS diff_hours
FROM keys AS k
LEFT JOIN sheet AS s ON s.machine_id IS NOT DISTINCT FROM k.machine_id AND s.day = k.day AND s.tag_name = k.tag_name
LEFT JOIN readings AS r ON r.machine_id IS NOT DISTINCT FROM k.machine_id AND r.day = k.day AND r.tag_name = k.tag_name
LEFT JOIN sheet_days AS sd ON sd.machine_id IS NOT DISTINCT FROM k.machine_id AND sd.day = k.day
LEFT JOIN reading_days AS rd ON rd.machine_id IS NOT DISTINCT FROM k.machine_id AND rd.day = k.day
