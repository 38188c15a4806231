-- The runs in turn. Each step of the recursion holds the whole store after one more run.
WITH RECURSIVE runs AS (
    SELECT run_no, row_number() OVER (ORDER BY run_no) AS step FROM (SELECT DISTINCT run_no FROM api_pages)
), states(step, launches) AS (
    SELECT 0::BIGINT, coalesce(list({id: id, launch_time: launch_time, success: success}), []) FROM stored
    UNION ALL
    SELECT runs.step, launches || coalesce((
        SELECT list(launch)
        FROM (SELECT arg_min({id: id, launch_time: launch_time, success: success}, place) AS launch
              FROM flown
              WHERE source = 'pages' AND flown.run_no = runs.run_no
                AND coalesce(launch_time > mark, true) AND NOT list_contains(ids, id)
              GROUP BY id)), [])
    FROM (SELECT *, list_max([l.launch_time FOR l IN launches]) AS mark, [l.id FOR l IN launches] AS ids
          FROM states) before
    JOIN runs ON runs.step = before.step + 1
)
SELECT run_no,
       list_max([l.launch_time FOR l IN before.launches]) AS mark_before,
       list_max([l.launch_time FOR l IN after.launches]) AS mark_after,
       len(after.launches) - len(before.launches) AS inserted,
       len(after.launches) AS total_launches,
       list_sum([(l.success IS TRUE)::INT FOR l IN after.launches])::BIGINT AS successful_launches
FROM runs JOIN states after USING (step) JOIN states before ON before.step = runs.step - 1
