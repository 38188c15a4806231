-- The announcements before each launch's first flown version.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY received_at, record_id) AS turn FROM versions WHERE launch_time IS NOT NULL
), flights AS (
    SELECT launch_id, min(turn) AS flown_turn, arg_min(launch_time, turn) AS actual_time
    FROM numbered WHERE NOT upcoming GROUP BY launch_id
), planned AS (
    SELECT *, launch_time > lag(launch_time) OVER (PARTITION BY launch_id ORDER BY turn) AS is_postponed
    FROM numbered LEFT JOIN flights USING (launch_id)
    WHERE upcoming AND coalesce(turn < flown_turn, true)
)
SELECT launch_id, count(*) AS plans, arg_min(launch_time, turn) AS first_planned,
       arg_max(launch_time, turn) AS last_planned, count(*) FILTER (is_postponed) AS postponements, actual_time,
       date_sub('second', first_planned, actual_time) AS slip_seconds
FROM planned
GROUP BY launch_id, actual_time
