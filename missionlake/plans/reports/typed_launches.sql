-- The stored launches as typed columns.
SELECT id, name, flight_number, rocket, launchpad, success, "window" AS window_seconds, launch_time,
       fire_time AS static_fire_time, launch_year, len(payloads)::INT AS payload_count,
       len(cores)::INT AS core_count, mass AS total_mass_kg, launch_delay_seconds
FROM stored
