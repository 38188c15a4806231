-- The members of declared objects for which there is no rule.
SELECT (nodes.path || '.' || member.key)[3:] AS field_path,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE lower(member.type) END AS json_type,
       count(DISTINCT doc_id) AS documents, min(run_no) AS first_run, max(run_no) AS last_run
FROM nodes JOIN delivered USING (place), json_each(nodes.value) member
WHERE source = 'feed' AND nodes.type = 'OBJECT'
  AND (nodes.path = '$' OR nodes.path IN (SELECT path FROM rules WHERE kind = 'object'))
  AND NOT EXISTS (SELECT 1 FROM rules WHERE parent = nodes.path AND rules.key = member.key)
GROUP BY ALL
