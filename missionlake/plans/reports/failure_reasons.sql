-- The failure entries per rocket and reason.
SELECT rocket,
       nullif(lower(trim(CASE WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$'
                              WHEN json_type(entry, '$.reason') = 'VARCHAR' THEN entry ->> '$.reason' END, ' ')), '')
           AS reason,
       count(*) AS entries, count(DISTINCT id) AS launches,
       avg(CASE WHEN json_type(entry, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (entry ->> '$.time')::DOUBLE END)
           AS average_time_seconds
FROM stored, unnest(failures) listed(entry)
GROUP BY 1, 2
