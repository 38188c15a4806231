-- The summary figures for every subset of year, pad and rocket.
SELECT grouping(launch_year, launchpad, rocket)::INT AS rolled_up, launch_year, launchpad, rocket,
       count(*) AS total_launches, count(*) FILTER (success) AS successful_launches,
       avg(mass) AS average_payload_mass_kg, avg(launch_delay_seconds) AS average_launch_delay_seconds
FROM stored
GROUP BY CUBE (launch_year, launchpad, rocket)
HAVING count(*) > 0
