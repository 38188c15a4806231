-- Each feed document's verdict and the top-level fields that break a rule.
SELECT doc_id, status,
       (SELECT string_agg(DISTINCT regexp_extract(field_path, '^\w+'), ',' ORDER BY regexp_extract(field_path, '^\w+'))
        FROM breaches b WHERE b.place = checked.place AND problem != 'malformed') AS bad_fields,
       id AS launch_id
FROM checked
WHERE source = 'feed'
