-- The five launches with the greatest known mass.
SELECT name AS launch_name, id AS launch_id, sum(payload.mass_kg) AS total_payload_mass_kg
FROM stored, unnest(payloads) entries(payload)
WHERE payload.mass_kg IS NOT NULL
GROUP BY ALL
ORDER BY 3 DESC, 2
LIMIT 5
