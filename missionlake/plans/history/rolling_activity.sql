-- The launches of the same pad in the 30 days up to each launch.
SELECT a.id, launchpad, a.launch_time, count(*) AS launches_30d, count(*) FILTER (b.success) AS successes_30d,
       sum(coalesce(b.mass, 0)) AS mass_30d_kg
FROM dated a JOIN dated b USING (launchpad)
WHERE b.launch_time > a.launch_time - INTERVAL 30 DAY AND b.launch_time <= a.launch_time
GROUP BY ALL
