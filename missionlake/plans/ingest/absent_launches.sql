-- The first flown feed document of each id that is not stored.
SELECT id, doc_id, name, launch_time, coalesce(launch_time <= mark, false) AS is_late
FROM flown, high_water
WHERE source = 'feed' AND id NOT IN (SELECT id FROM stored)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1
