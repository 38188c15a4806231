-- The launch ids with more than one flown row.
SELECT launch_id, count(*) AS row_count, count(DISTINCT record_id) AS versions,
       count(DISTINCT (launch_name, flight_number, date_utc, launchpad, success)) AS variants,
       variants > 1 AS is_conflicting, first(record_id ORDER BY received_at, record_id) AS first_record_id
FROM launch_records
WHERE NOT upcoming
GROUP BY launch_id
HAVING count(*) > 1
