-- The store after an incremental load of the pages.
SELECT id, false AS is_new, name, flight_number, launch_time, launch_delay_seconds FROM stored
UNION ALL
SELECT id, true, name, flight_number, launch_time, launch_delay_seconds FROM added WHERE source = 'pages'
