-- The feed documents that break each rule, per run.
SELECT run_no, field_path, problem, count(DISTINCT doc_id) AS documents, min(doc_id) AS first_doc_id
FROM breaches JOIN delivered USING (place)
WHERE source = 'feed'
GROUP BY ALL
