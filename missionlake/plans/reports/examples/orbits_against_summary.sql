-- Launches by the orbit of their first payload, set against the figures of the summary table.
WITH by_orbit AS (
    SELECT upper(launch:payloads[0].orbit::string) AS primary_orbit,
           count(*) AS launches,
           count_if(launch:success::boolean) AS successes,
           count(launch:links.webcast::string) AS webcasts,
           avg(launch:payloads[0].mass_kg::double) AS average_primary_mass_kg
    FROM parsed_launches
    GROUP BY 1
)
SELECT *,
       100D * launches / (SELECT max(total_launches) FROM launch_aggregates) AS percent_of_launches,
       try_divide(average_primary_mass_kg, (SELECT max(average_payload_mass_kg) FROM launch_aggregates))
           AS mass_against_average_launch
FROM by_orbit
ORDER BY launches DESC, primary_orbit
