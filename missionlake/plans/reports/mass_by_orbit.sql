-- Payloads and mass per year, orbit and type.
SELECT launch_year, p.orbit, p.type AS payload_type, count(*) AS payloads, count(DISTINCT id) AS launches,
       count(p.mass_kg) AS weighed_payloads, sum(p.mass_kg) AS total_mass_kg,
       coalesce(sum(p.mass_kg) FILTER (success), 0) AS delivered_mass_kg,
       sum(p.mass_kg) / nullif(sum(sum(p.mass_kg)) OVER (PARTITION BY launch_year), 0) AS year_share
FROM (SELECT id, launch_year, success, unnest(payloads) AS p FROM stored)
GROUP BY 1, 2, 3
