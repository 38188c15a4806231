-- Interpolated percentiles of the positive delays of each rocket.
SELECT rocket, count(*) AS launches, quantile_cont(launch_delay_seconds, 0.5) AS p50_seconds,
       quantile_cont(launch_delay_seconds, 0.9) AS p90_seconds,
       quantile_cont(launch_delay_seconds, 0.99) AS p99_seconds, max(launch_delay_seconds) AS max_seconds
FROM stored
WHERE launch_delay_seconds > 0
GROUP BY rocket
