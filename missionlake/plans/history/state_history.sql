-- Runs of equal consecutive versions.
WITH changes AS (
    SELECT *, (launch_name, launchpad, date_utc, upcoming, success) IS DISTINCT FROM
              lag((launch_name, launchpad, date_utc, upcoming, success)) OVER ordered AS is_change
    FROM versions
    WINDOW ordered AS (PARTITION BY launch_id ORDER BY received_at, record_id)
)
SELECT launch_id, state_no, launch_name, launchpad, date_utc, upcoming, success, min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY launch_id ORDER BY state_no) AS valid_to, count(*) AS versions
FROM (SELECT *, (sum(is_change::INT) OVER (PARTITION BY launch_id ORDER BY received_at, record_id))::INT AS state_no
      FROM changes)
GROUP BY launch_id, state_no, launch_name, launchpad, date_utc, upcoming, success
