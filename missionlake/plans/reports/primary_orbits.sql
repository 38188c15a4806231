-- What the default example file returns.
SELECT upper(payloads[1].orbit) AS primary_orbit, count(*) AS launches, count(*) FILTER (success) AS successes,
       count(launch_data ->> '$.links.webcast') AS webcasts, avg(payloads[1].mass_kg) AS average_primary_mass_kg,
       100::DOUBLE * count(*) / (SELECT count(*) FROM stored) AS percent_of_launches,
       avg(payloads[1].mass_kg) / (SELECT nullif(avg(mass), 0) FROM stored) AS mass_against_average_launch
FROM stored
GROUP BY 1
