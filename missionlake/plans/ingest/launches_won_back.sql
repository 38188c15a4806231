-- The launches of the feed that only a repaired document reports as flown.
SELECT id, doc_id, name, launch_time, ids AS payload_count, known_mass AS total_mass_kg
FROM repairs
WHERE outcome = 'repaired' AND NOT upcoming
  AND id NOT IN (SELECT id FROM raw_launches UNION SELECT id FROM flown WHERE source = 'feed')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1
