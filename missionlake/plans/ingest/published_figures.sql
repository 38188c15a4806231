-- The headline figures of the store after a load of the pages.
WITH launches AS (
    SELECT *, nullif(regexp_extract(date_utc, '^\d{4}'), '') AS written_year
    FROM (SELECT id, date_utc, launchpad, success, mass, launch_time, fire_time FROM stored
          UNION ALL
          SELECT id, date_utc, launchpad, success, mass, launch_time, fire_time FROM added WHERE source = 'pages')
)
SELECT 'yearly' AS report, written_year AS group_key, count(*) AS launches,
       100::DOUBLE * count(*) FILTER (success) / count(*) AS figure
FROM launches GROUP BY 2
UNION ALL
(SELECT 'top_mass', id, 1, mass FROM launches WHERE mass IS NOT NULL ORDER BY mass DESC, id LIMIT 5)
UNION ALL
SELECT 'delay', written_year, count(*), avg(date_sub('hour', fire_time, launch_time))
FROM launches WHERE launch_time > fire_time GROUP BY 2
UNION ALL
SELECT 'launchpad', launchpad, count(*), avg(coalesce(mass, 0)) FROM launches GROUP BY 2
