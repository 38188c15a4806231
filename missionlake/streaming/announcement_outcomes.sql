-- Each announcement and the first flown version within 60 days.
SELECT a.record_id, a.launch_id,
       CASE WHEN f.record_id IS NOT NULL THEN 'flown'
            WHEN (SELECT max(received_at) FROM versions) > a.received_at + INTERVAL 60 DAY THEN 'overdue'
            ELSE 'waiting' END AS status,
       f.record_id AS flown_record_id, date_sub('second', a.received_at, f.received_at) AS wait_seconds
FROM versions a
LEFT JOIN versions f ON f.launch_id = a.launch_id AND NOT f.upcoming
     AND f.received_at BETWEEN a.received_at AND a.received_at + INTERVAL 60 DAY
WHERE a.upcoming
QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY f.received_at, f.record_id) = 1
