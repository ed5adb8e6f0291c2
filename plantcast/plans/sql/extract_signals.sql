-- The nightly ingest's wide table: items collapsed to the one read last, one column per tag.
WITH items AS (
    SELECT request_id, machine_id, tag_id, fetched_at,
        unnest(regexp_extract_all(body, '(?i)<item(?:[\s/][^>]*)?>')) AS tag,
        generate_subscripts(regexp_extract_all(body, '(?i)<item(?:[\s/][^>]*)?>'), 1) - 1 AS pos
    FROM responses WHERE status = 200 AND body IS NOT NULL
),
attrs AS (
    SELECT *,
        CASE WHEN regexp_matches(tag, '(?i)\sevent_time\s*=\s*"')
             THEN regexp_extract(tag, '(?i)\sevent_time\s*=\s*"([^"]*)"', 1) END AS event_time_raw,
        CASE WHEN regexp_matches(tag, '(?i)\svalue\s*=\s*"')
             THEN regexp_extract(tag, '(?i)\svalue\s*=\s*"([^"]*)"', 1) END AS value_raw
    FROM items
),
judged AS (
    SELECT *, url_decode(event_time_raw) AS t,
        CASE WHEN event_time_raw IS NULL THEN 'missing_event_time'
             WHEN value_raw IS NULL THEN 'missing_value'
             WHEN NOT coalesce(regexp_full_match(url_decode(event_time_raw),
                      '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}')
                  AND try_cast(substr(url_decode(event_time_raw), 1, 19) AS TIMESTAMP) IS NOT NULL, false)
                  THEN 'bad_event_time'
             WHEN NOT regexp_full_match(value_raw, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                  THEN 'bad_value'
        END AS reason
    FROM attrs
),
valid AS (
    SELECT request_id, machine_id, tag_id, fetched_at, CAST(pos AS INTEGER) AS pos,
        CAST(substr(t, 1, 19) AS TIMESTAMP) AS event_time,
        CAST(trim(value_raw) AS DOUBLE) / 3600000.0 AS hours
    FROM judged WHERE reason IS NULL
),
named AS (
    SELECT v.*, t.tag_name,
        row_number() OVER (PARTITION BY v.machine_id, v.event_time, v.tag_id
                           ORDER BY v.fetched_at DESC, v.pos DESC, v.request_id DESC) AS rn
    FROM valid v JOIN tags t USING (tag_id)
),
wide AS (
    SELECT machine_id, event_time,
    max(hours) FILTER (WHERE tag_name = 'serial_production') AS serial_production,
    max(hours) FILTER (WHERE tag_name = 'program_running') AS program_running,
    max(hours) FILTER (WHERE tag_name = 'warm_up') AS warm_up,
    max(hours) FILTER (WHERE tag_name = 'program_tryout') AS program_tryout,
    max(hours) FILTER (WHERE tag_name = 'manual_mode') AS manual_mode,
    max(hours) FILTER (WHERE tag_name = 'powered_on') AS powered_on,
    max(hours) FILTER (WHERE tag_name = 'setup') AS setup,
    max(hours) FILTER (WHERE tag_name = 'quality_check') AS quality_check,
    max(hours) FILTER (WHERE tag_name = 'scheduled_break') AS scheduled_break,
    max(hours) FILTER (WHERE tag_name = 'cleaning') AS cleaning,
    max(hours) FILTER (WHERE tag_name = 'service') AS service,
    max(hours) FILTER (WHERE tag_name = 'no_workpiece') AS no_workpiece,
    max(hours) FILTER (WHERE tag_name = 'no_program') AS no_program,
    max(hours) FILTER (WHERE tag_name = 'no_tool') AS no_tool,
    max(hours) FILTER (WHERE tag_name = 'no_drawing') AS no_drawing,
    max(hours) FILTER (WHERE tag_name = 'repair') AS repair,
    max(hours) FILTER (WHERE tag_name = 'breakdown') AS breakdown,
    max(hours) FILTER (WHERE tag_name = 'emergency_stop') AS emergency_stop,
    max(hours) FILTER (WHERE tag_name = 'powered_off') AS powered_off,
    max(hours) FILTER (WHERE tag_name = 'performance') AS performance,
    max(hours) FILTER (WHERE tag_name = 'availability') AS availability,
    max(hours) FILTER (WHERE tag_name = 'coolant_low') AS coolant_low,
    max(hours) FILTER (WHERE tag_name = 'operator_absent') AS operator_absent
    FROM named WHERE rn = 1 GROUP BY machine_id, event_time
)
SELECT w.machine_id, m.machine_name, w.event_time, w.serial_production, w.program_running, w.warm_up, w.program_tryout, w.manual_mode, w.powered_on, w.setup, w.quality_check, w.scheduled_break, w.cleaning, w.service, w.no_workpiece, w.no_program, w.no_tool, w.no_drawing, w.repair, w.breakdown, w.emergency_stop, w.powered_off, w.performance, w.availability, w.coolant_low, w.operator_absent
FROM wide w LEFT JOIN machines m USING (machine_id)
