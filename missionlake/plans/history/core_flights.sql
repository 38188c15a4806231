-- Each core's flights in order.
WITH entries AS (
    SELECT * FROM (SELECT id, launch_time, unnest(cores) AS c, generate_subscripts(cores, 1) AS place FROM dated)
    WHERE c.core IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, c.core ORDER BY place) = 1
)
SELECT c.core AS core_id, id AS launch_id, row_number() OVER career AS flight_no, c.flight AS declared_flight,
       row_number() OVER career = c.flight AS count_matches,
       date_sub('second', lag(launch_time) OVER career, launch_time) AS turnaround_seconds,
       lag(c.landing_success) OVER career AS previous_landing_success
FROM entries
WINDOW career AS (PARTITION BY c.core ORDER BY launch_time, id)
