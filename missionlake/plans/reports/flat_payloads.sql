-- One row per payload entry, and one for a launch without any.
SELECT id AS launch_id, (place - 1)::INT AS payload_index, launchpad, p.id AS payload_id, p.name AS payload_name,
       p.type AS payload_type, p.orbit, p.mass_kg, p.mass_kg / nullif(mass, 0) AS mass_share
FROM (SELECT id, launchpad, mass, unnest(payloads) AS p, generate_subscripts(payloads, 1) AS place FROM stored)
UNION ALL
SELECT id, NULL, launchpad, NULL, NULL, NULL, NULL, NULL, NULL FROM stored WHERE len(payloads) = 0
