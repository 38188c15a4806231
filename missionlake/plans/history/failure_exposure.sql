-- Breadth-first search from the failed launches.
WITH RECURSIVE reached(id, hops, nearest_failed_id) USING KEY (id) AS (
    SELECT id, 0, id FROM stored WHERE NOT success
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_failed_id)
    FROM reached JOIN linked USING (id)
    WHERE other NOT IN (SELECT id FROM recurring.reached)
    GROUP BY other
)
SELECT * FROM reached
