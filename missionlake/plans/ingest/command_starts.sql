-- The load command on no store, on the store that this left, and on the archived store.
WITH backfill AS (
    SELECT * FROM flown WHERE source = 'pages' QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1
), states AS (
    SELECT 1 AS start_no, true AS is_new, launch_time, success, mass, launch_delay_seconds FROM backfill
    UNION ALL SELECT 2, false, launch_time, success, mass, launch_delay_seconds FROM backfill
    UNION ALL SELECT 3, false, launch_time, success, mass, launch_delay_seconds FROM stored
    UNION ALL SELECT 3, true, launch_time, success, mass, launch_delay_seconds FROM added WHERE source = 'pages'
)
SELECT start_no,
       CASE WHEN max(launch_time) FILTER (NOT is_new) IS NULL THEN 'backfill' ELSE 'incremental' END AS mode,
       max(launch_time) FILTER (NOT is_new) AS mark,
       count(*) FILTER (is_new) AS inserted,
       count(is_new) AS total_launches,
       (sum((success IS TRUE)::INT) FILTER (is_new IS NOT NULL))::BIGINT AS successful_launches,
       avg(mass) AS average_payload_mass_kg,
       avg(launch_delay_seconds) AS average_launch_delay_seconds
FROM (VALUES (1), (2), (3)) starts(start_no) LEFT JOIN states USING (start_no)
GROUP BY start_no
