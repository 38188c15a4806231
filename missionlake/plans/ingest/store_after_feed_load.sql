-- The store after an incremental load of the feed that never stopped.
SELECT id, false AS is_new, name, launch_time, launch_delay_seconds FROM stored
UNION ALL
SELECT id, true, name, launch_time, launch_delay_seconds FROM added WHERE source = 'feed'
