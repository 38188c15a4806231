-- The five heaviest launches of each pad and year.
SELECT launchpad, launch_year,
       (row_number() OVER (PARTITION BY launchpad, launch_year ORDER BY mass DESC, id))::INT AS mass_rank,
       id AS launch_id, name AS launch_name, mass AS total_payload_mass_kg,
       mass / nullif(sum(mass) OVER (PARTITION BY launchpad, launch_year), 0) AS mass_share
FROM dated
WHERE mass IS NOT NULL
QUALIFY mass_rank <= 5
