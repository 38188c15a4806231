-- Unreadable and contradictory date fields.
WITH seconds AS (
    SELECT id, date_unix, static_fire_date_unix, static_fire_date_utc,
           floor(epoch(launch_time))::BIGINT AS utc, floor(epoch(fire_time))::BIGINT AS fire,
           floor(epoch(instant))::BIGINT AS there
    FROM stored LEFT JOIN dates ON text = date_local
)
SELECT id, 'utc_unreadable' AS problem, NULL::BIGINT AS difference_seconds FROM seconds WHERE utc IS NULL
UNION ALL SELECT id, 'local_unreadable', NULL FROM seconds WHERE there IS NULL
UNION ALL SELECT id, 'fire_unreadable', NULL FROM seconds WHERE fire IS NULL AND static_fire_date_utc IS NOT NULL
UNION ALL SELECT id, 'unix_differs', date_unix - utc FROM seconds WHERE date_unix != utc
UNION ALL SELECT id, 'local_differs', there - utc FROM seconds WHERE there != utc
UNION ALL SELECT id, 'fire_unix_differs', static_fire_date_unix - fire FROM seconds WHERE static_fire_date_unix != fire
UNION ALL SELECT id, 'fire_not_before_launch', fire - utc FROM seconds WHERE fire >= utc
