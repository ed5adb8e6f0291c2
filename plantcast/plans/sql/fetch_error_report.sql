-- Failed requests and whether a later request for the same pair succeeded.
SELECT f.request_id, f.machine_id, f.tag_id, f.status, f.error,
    EXISTS (SELECT 1 FROM responses o WHERE o.machine_id = f.machine_id AND o.tag_id = f.tag_id
            AND o.status = 200 AND o.fetched_at > f.fetched_at) AS recovered
FROM responses f WHERE f.status IS NULL OR f.status <> 200
