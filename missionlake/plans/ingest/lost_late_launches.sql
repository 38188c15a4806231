-- The flown launches of the feed that are neither stored nor added.
SELECT id, count(*) OVER (PARTITION BY id) AS deliveries, doc_id, launchpad, launch_time,
       date_sub('second', launch_time, mark) AS seconds_behind
FROM flown, high_water
WHERE source = 'feed' AND id NOT IN (SELECT id FROM stored UNION SELECT id FROM added WHERE source = 'feed')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1
