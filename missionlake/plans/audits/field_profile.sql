-- Null, empty and distinct values of each top-level key.
SELECT member.key AS field_name, count(*) AS documents, count(*) FILTER (member.type = 'NULL') AS null_values,
       count(*) FILTER (member.value::VARCHAR IN ('""', '[]')) AS empty_values,
       CASE WHEN member.key IN (SELECT key FROM rules WHERE parent = '$' AND kind NOT IN ('list', 'object'))
            THEN count(DISTINCT member.value ->> '$') END AS distinct_values
FROM raw_launches, json_each(launch_data) member
GROUP BY member.key
