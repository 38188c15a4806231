-- The summary of the first flown feed document of each id.
SELECT 1 AS id, count(*) AS total_launches, sum((success IS TRUE)::INT)::BIGINT AS successful_launches,
       avg(mass) AS average_payload_mass_kg, avg(launch_delay_seconds) AS average_launch_delay_seconds
FROM (SELECT * FROM flown WHERE source = 'feed' QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1)
