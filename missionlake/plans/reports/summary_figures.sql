-- The summary row, without the time of its refresh.
SELECT 1 AS id, count(*) AS total_launches, sum((success IS TRUE)::INT)::BIGINT AS successful_launches,
       avg(mass) AS average_payload_mass_kg, avg(launch_delay_seconds) AS average_launch_delay_seconds
FROM stored
