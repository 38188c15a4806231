-- Each version's delay, or why it has none.
SELECT record_id, launch_id,
       CASE WHEN nullif(date_utc, '') IS NULL OR nullif(static_fire_date_utc, '') IS NULL THEN 'absent'
            WHEN launch.text IS NULL OR fire.text IS NULL THEN 'unreadable'
            WHEN launch.has_zone != fire.has_zone THEN 'mixed_zones' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN date_sub('second', fire.instant, launch.instant) END AS launch_delay_seconds
FROM versions
LEFT JOIN dates launch ON launch.text = date_utc
LEFT JOIN dates fire ON fire.text = static_fire_date_utc
