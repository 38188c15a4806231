-- Launches and mean mass per pad.
SELECT launchpad AS launchpad_id, count(*) AS total_launches, avg(coalesce(mass, 0)) AS average_payload_mass_kg
FROM stored
GROUP BY 1
ORDER BY 2 DESC, 1
