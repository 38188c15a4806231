-- An empty store after one load of the pages.
SELECT id, name, flight_number, success, launch_time, payload_count, launch_delay_seconds
FROM flown
WHERE source = 'pages'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1
