-- The feed's verdicts per day.
SELECT make_timestamp(place[1])::DATE AS received_date, count(*) AS documents,
       count(*) FILTER (status = 'valid') AS valid_documents,
       count(*) FILTER (status = 'invalid') AS invalid_documents,
       count(*) FILTER (status = 'malformed') AS malformed_documents,
       100::DOUBLE * count(*) FILTER (status != 'valid') / count(*) AS rejected_percent
FROM checked
WHERE source = 'feed'
GROUP BY 1
