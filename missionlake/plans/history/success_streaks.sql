-- Runs of successes: a rocket's launches grouped by the number of failures before them.
SELECT rocket, row_number() OVER (PARTITION BY rocket ORDER BY failures_before) AS streak_no,
       count(*) FILTER (success) AS launches, first(id ORDER BY launch_time, id) AS first_id,
       min(launch_time) AS started_at, max(launch_time) FILTER (success) AS last_at,
       max(id) FILTER (NOT success) AS ended_by_id
FROM (SELECT *, count(*) FILTER (NOT success) OVER (
                    PARTITION BY rocket ORDER BY launch_time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    AS failures_before
      FROM dated WHERE success IS NOT NULL)
GROUP BY rocket, failures_before
HAVING bool_or(success)
