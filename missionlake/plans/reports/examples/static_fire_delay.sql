-- Whole hours from static fire to launch, for launches that came after their static fire.
SELECT bigint(left(date_utc, 4)) AS launch_year,
       avg(waited DIV INTERVAL 1 HOUR) AS average_delay_hours,
       max(waited DIV INTERVAL 1 HOUR) AS max_delay_hours
FROM (
    SELECT date_utc, instant(date_utc) - instant(static_fire_date_utc) AS waited
    FROM raw_launches
    LATERAL VIEW json_tuple(launch_data, 'date_utc', 'static_fire_date_utc') AS date_utc, static_fire_date_utc
)
WHERE waited > INTERVAL 0 SECOND
GROUP BY 1
ORDER BY 1
