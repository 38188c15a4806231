-- Launches and successes by the year written in the date.
SELECT try_cast(regexp_extract(date_utc, '^\d{4}') AS INT) AS launch_year, count(*) AS total_launches,
       count(*) FILTER (success) AS successful_launches,
       100::DOUBLE * successful_launches / total_launches AS success_rate
FROM stored
GROUP BY 1
ORDER BY 1 NULLS LAST
