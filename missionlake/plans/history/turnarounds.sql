-- Each launch's predecessor on its pad, and whether the time between them is a record.
SELECT *, pad_launch_no = 2 OR coalesce(turnaround_seconds < min(turnaround_seconds) OVER (
           PARTITION BY launchpad ORDER BY pad_launch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false)
           AS is_record
FROM (SELECT id, launchpad, launch_time, row_number() OVER pad AS pad_launch_no, lag(id) OVER pad AS previous_id,
             date_sub('second', lag(launch_time) OVER pad, launch_time) AS turnaround_seconds
      FROM dated
      WINDOW pad AS (PARTITION BY launchpad ORDER BY launch_time, id))
