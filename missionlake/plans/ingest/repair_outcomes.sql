-- What becomes of the feed documents whose payloads are bare ids.
SELECT doc_id, outcome, ids AS payload_count,
       CASE WHEN outcome = 'repaired' THEN id END AS launch_id,
       CASE WHEN outcome = 'repaired' THEN known_mass END AS total_mass_kg
FROM repairs
