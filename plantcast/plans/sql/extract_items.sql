-- Valid items of status-200 bodies as (request, position, second, hours).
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
)
SELECT request_id, machine_id, tag_id, pos, event_time, hours FROM valid
