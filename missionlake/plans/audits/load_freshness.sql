-- The lag from launch to loading, per month of loading.
SELECT date_trunc('month', ingested_at)::DATE AS load_month, count(*) AS launches,
       count(*) - count(launch_time) AS unreadable_dates, avg(lag) AS average_lag_seconds,
       max(lag) AS max_lag_seconds, count(*) FILTER (lag > 172800) AS late_launches,
       max(max(launch_time)) OVER (ORDER BY load_month) AS newest_launch_time
FROM (SELECT *, date_sub('second', launch_time, ingested_at) AS lag FROM stored)
GROUP BY load_month
