-- The mode and mark of the next load.
SELECT CASE WHEN max(launch_time) IS NULL THEN 'backfill' ELSE 'incremental' END AS mode,
       max(launch_time) AS mark,
       (SELECT id FROM dated ORDER BY launch_time DESC, id DESC LIMIT 1) AS mark_launch_id,
       count(*) AS launches,
       count(*) - count(launch_time) AS unreadable_dates,
       count(*) FILTER (launch_time > ingested_at) AS stored_before_flight
FROM stored
