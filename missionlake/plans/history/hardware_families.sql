-- The lowest launch id that each launch reaches.
WITH RECURSIVE reached(id, origin) AS (
    SELECT id, id FROM stored WHERE id NOT IN (SELECT id FROM linked WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN linked USING (id) WHERE origin < other
)
SELECT id, family_id, count(*) OVER family AS family_size, count(*) FILTER (NOT success) OVER family AS family_failures
FROM (SELECT id, min(origin) AS family_id FROM reached GROUP BY id) JOIN stored USING (id)
WINDOW family AS (PARTITION BY family_id)
