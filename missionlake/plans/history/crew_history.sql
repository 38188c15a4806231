-- Each person's flights, crewmates and roles.
WITH seats AS (
    SELECT id, launch_time,
           CASE WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$'
                WHEN json_type(entry, '$.crew') = 'VARCHAR' THEN entry ->> '$.crew' END AS crew_id,
           CASE WHEN json_type(entry, '$.role') = 'VARCHAR' THEN entry ->> '$.role' END AS role
    FROM stored, unnest(crew) listed(entry)
    WHERE crew_id IS NOT NULL
)
SELECT a.crew_id, count(DISTINCT id) AS flights, min(a.launch_time) AS first_launch_time,
       max(a.launch_time) AS last_launch_time, count(DISTINCT b.crew_id) - 1 AS crewmates,
       string_agg(DISTINCT a.role, ',' ORDER BY a.role) AS roles
FROM seats a JOIN seats b USING (id)
GROUP BY a.crew_id
