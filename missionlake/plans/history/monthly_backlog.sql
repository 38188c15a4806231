-- The state of every launch at the start of every month.
WITH checkpoints AS (
    SELECT unnest(generate_series(date_trunc('month', min(received_at)) + INTERVAL 1 MONTH,
                                  date_trunc('month', max(received_at)) + INTERVAL 1 MONTH,
                                  INTERVAL 1 MONTH)) AS moment
    FROM versions
), states AS (
    SELECT moment, launchpad, upcoming, launch_time
    FROM checkpoints JOIN versions ON received_at < moment
    QUALIFY row_number() OVER (PARTITION BY moment, launch_id ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT moment::DATE AS as_of, launchpad, count(*) AS upcoming_launches,
       count(*) FILTER (launch_time < moment) AS overdue_launches
FROM states
WHERE upcoming
GROUP BY ALL
