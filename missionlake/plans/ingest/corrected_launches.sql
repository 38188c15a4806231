-- The stored launches with the latest flown versions merged in.
WITH applied AS (
    SELECT launch_id AS id, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           launch_name AS name, v.launchpad, v.date_utc, v.success, record_id
    FROM latest_flown v LEFT JOIN stored s ON s.id = launch_id
    WHERE s.id IS NULL OR received_at > ingested_at AND (
        launch_name IS DISTINCT FROM s.name OR v.launchpad IS DISTINCT FROM s.launchpad
        OR v.date_utc IS DISTINCT FROM s.date_utc OR v.success IS DISTINCT FROM s.success)
)
SELECT * FROM applied
UNION ALL
SELECT id, 'kept', name, launchpad, date_utc, success, NULL FROM stored WHERE id NOT IN (SELECT id FROM applied)
