-- Launches reported in time, and late versions, per pad and week.
SELECT launchpad, date_trunc('week', launch_time)::DATE AS week_start,
       count(DISTINCT launch_id) FILTER (received_at <= launch_time + INTERVAL 7 DAY) AS launches,
       count(*) FILTER (received_at > launch_time + INTERVAL 7 DAY) AS late_versions
FROM versions
WHERE NOT upcoming AND launch_time IS NOT NULL
GROUP BY ALL
