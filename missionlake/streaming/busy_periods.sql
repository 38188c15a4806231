-- Each pad's launches, cut wherever more than 48 hours pass.
WITH pauses AS (
    SELECT *, launch_time > lag(launch_time) OVER (PARTITION BY launchpad ORDER BY launch_time) + INTERVAL 48 HOUR
              AS follows_pause
    FROM dated
)
SELECT launchpad, min(launch_time) AS started_at, max(launch_time) AS ended_at, count(*) AS launches,
       sum(coalesce(mass, 0)) AS total_mass_kg
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY launchpad ORDER BY launch_time) AS period
      FROM pauses)
GROUP BY launchpad, period
