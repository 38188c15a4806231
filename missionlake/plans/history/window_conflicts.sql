-- The launches whose windows share an instant on one pad.
WITH periods AS (
    SELECT id, launchpad, launch_time, epoch_us(launch_time) AS opens,
           epoch_us(launch_time) + greatest("window", 0)::HUGEINT * 1000000 AS closes
    FROM dated
)
SELECT a.id, launchpad, a.launch_time, count(*) AS conflicts, min(b.id) AS first_other_id
FROM periods a JOIN periods b USING (launchpad)
WHERE a.id != b.id AND a.opens <= b.closes AND b.opens <= a.closes
GROUP BY ALL
