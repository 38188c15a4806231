-- The outcome of every delivered document, counted per run.
WITH outcomes AS (
    SELECT run_no,
           CASE WHEN status != 'valid' THEN 'invalid' WHEN upcoming THEN 'upcoming'
                WHEN launch_time <= mark THEN 'not_newer'
                WHEN id IN (SELECT id FROM stored) THEN 'already_stored'
                WHEN place IN (SELECT place FROM added) THEN 'inserted' ELSE 'duplicate' END AS outcome
    FROM checked, high_water
    WHERE source = 'pages'
)
SELECT run_no, pages, count(outcome) AS fetched,
       count(*) FILTER (outcome = 'invalid') AS invalid,
       count(*) FILTER (outcome = 'upcoming') AS upcoming,
       count(*) FILTER (outcome = 'not_newer') AS not_newer,
       count(*) FILTER (outcome = 'already_stored') AS already_stored,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'inserted') AS inserted
FROM (SELECT run_no, coalesce(sum(stop_page) FILTER (status = 'complete'), 0)::BIGINT AS pages
      FROM fetches GROUP BY run_no)
LEFT JOIN outcomes USING (run_no)
GROUP BY run_no, pages
