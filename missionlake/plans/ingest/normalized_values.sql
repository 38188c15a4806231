-- The plain values of the valid feed documents, without their text.
SELECT doc_id, id, flight_number, upcoming, success, window_seconds, launch_delay_seconds, mass AS total_mass_kg
FROM checked
WHERE source = 'feed' AND status = 'valid'
