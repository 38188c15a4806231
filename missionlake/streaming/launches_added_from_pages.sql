-- What one batch load of the pages would add.
SELECT id, name, flight_number, launch_time, launch_delay_seconds FROM added WHERE source = 'pages'
