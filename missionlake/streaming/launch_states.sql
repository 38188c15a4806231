-- Each launch's latest version.
SELECT launch_id, record_id, received_at, launch_name, launchpad, date_utc, upcoming, success, first_seen_at,
       launch_id IN (SELECT launch_id FROM latest_flown) AS ever_flown
FROM latest
JOIN (SELECT launch_id, min(received_at) AS first_seen_at FROM versions GROUP BY launch_id) USING (launch_id)
