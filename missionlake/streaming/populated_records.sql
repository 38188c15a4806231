-- The payloads of every flown version, counted and weighed.
WITH found AS (
    SELECT record_id, count(*) AS entries, sum(mass_kg) AS total_mass_kg,
           len(list_distinct(flatten(list(customers)))) AS names
    FROM (SELECT record_id, unnest(payload_ids) AS payload_id FROM versions) JOIN payload_records USING (payload_id)
    GROUP BY record_id
)
SELECT record_id, launch_id, coalesce(entries, 0)::INT AS resolved,
       (coalesce(len(payload_ids), 0) - resolved)::INT AS unresolved, total_mass_kg,
       coalesce(names, 0)::INT AS customer_count
FROM versions LEFT JOIN found USING (record_id)
WHERE NOT upcoming
