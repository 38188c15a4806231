-- Launches from one pad within 24 hours under the same name.
WITH named AS (SELECT *, replace(replace(lower(name), ' ', ''), 'ς', 'σ') AS plain_name FROM dated)
SELECT a.id AS id_a, b.id AS id_b, launchpad, abs(date_sub('second', a.launch_time, b.launch_time)) AS seconds_apart,
       a.flight_number = b.flight_number AS same_flight_number
FROM named a JOIN named b USING (launchpad, plain_name)
WHERE a.id < b.id AND plain_name != ''
  AND b.launch_time BETWEEN a.launch_time - INTERVAL 24 HOUR AND a.launch_time + INTERVAL 24 HOUR
