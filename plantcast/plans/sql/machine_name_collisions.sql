-- Display names (trimmed, lower-cased) carried by two or more machines.
SELECT lower(regexp_replace(machine_name, '^\s+|\s+$', '', 'g')) AS name_key,
    count(DISTINCT machine_id) AS machines, count(DISTINCT machine_name) AS variants
FROM machines WHERE machine_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT machine_id) >= 2
