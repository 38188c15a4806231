-- The five launches with the greatest known payload mass.
SELECT get_json_object(launch_data, '$.name') AS launch_name, id AS launch_id, total_payload_mass_kg
FROM (
    SELECT id, launch_data, launch_mass(launch_data) AS total_payload_mass_kg
    FROM raw_launches
    ORDER BY total_payload_mass_kg DESC NULLS LAST, id
    LIMIT 5
)
WHERE total_payload_mass_kg IS NOT NULL
