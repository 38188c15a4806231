-- Payload ids that are unknown, unused, shared or repeated.
WITH used AS (
    SELECT payload_id, count(*) AS times, count(DISTINCT launch_id) AS users, min(launch_id) AS first_launch_id
    FROM latest, unnest(payload_ids) ids(payload_id)
    WHERE payload_id IS NOT NULL
    GROUP BY payload_id
)
SELECT payload_id,
       CASE WHEN p.payload_id IS NULL THEN 'unknown' WHEN times IS NULL THEN 'unused'
            WHEN users > 1 THEN 'shared' WHEN times > 1 THEN 'repeated' END AS problem,
       coalesce(times, 0) AS reference_count, coalesce(users, 0) AS launches, first_launch_id
FROM used FULL JOIN payload_records p USING (payload_id)
WHERE problem IS NOT NULL
