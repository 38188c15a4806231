-- Launches and mean payload mass per launch site; an unknown mass counts as 0.
SELECT get_json_object(launch_data, '$.launchpad') AS launchpad_id,
       count(*) AS total_launches,
       avg(coalesce(mass, 0)) AS average_payload_mass_kg
FROM (SELECT launch_data, launch_mass(launch_data) AS mass FROM raw_launches)
GROUP BY 1
ORDER BY total_launches DESC, launchpad_id
