-- The latest version of each launch with its payload records.
WITH found AS (
    SELECT launch_id, list(payload_records ORDER BY place) AS payloads, sum(mass_kg) AS total_mass_kg
    FROM (SELECT launch_id, unnest(payload_ids) AS id, generate_subscripts(payload_ids, 1) AS place FROM latest)
    JOIN payload_records ON payload_id = id
    GROUP BY launch_id
)
SELECT launch_id, record_id, coalesce(payloads, []) AS payloads,
       (coalesce(len(payload_ids), 0) - coalesce(len(found.payloads), 0))::INT AS unresolved, total_mass_kg
FROM latest LEFT JOIN found USING (launch_id)
