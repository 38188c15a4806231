-- Whole hours from static fire to a later launch, by written year.
SELECT date_utc[1:4]::BIGINT AS launch_year,
       avg(date_sub('hour', fire_time, launch_time)) AS average_delay_hours,
       max(date_sub('hour', fire_time, launch_time)) AS max_delay_hours
FROM stored
WHERE launch_time > fire_time
GROUP BY 1
ORDER BY 1
