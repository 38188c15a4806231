-- The payloads whose kilograms are in doubt.
SELECT payload_id,
       CASE WHEN mass_kg IS NULL AND mass_lbs IS NOT NULL THEN 'only_in_pounds'
            WHEN mass_kg < 0 THEN 'negative'
            WHEN abs(mass_kg - mass_lbs * 0.45359237) > 1 + mass_kg / 100 THEN 'units_disagree' END AS problem,
       mass_kg, mass_lbs * 0.45359237 AS kg_by_pounds
FROM payload_records
WHERE problem IS NOT NULL
