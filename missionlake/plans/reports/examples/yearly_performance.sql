-- Launches, successes and success rate by the year that the date is written with.
SELECT try_cast(regexp_extract(launch.date_utc, '^[0-9]{4}', 0) AS INT) AS launch_year,
       count(*) AS total_launches,
       count_if(launch.success) AS successful_launches,
       successful_launches * 100D / total_launches AS success_rate
FROM raw_launches
LATERAL VIEW inline(array(from_json(launch_data, 'date_utc string, success boolean'))) launch
GROUP BY 1
ORDER BY launch_year NULLS LAST
