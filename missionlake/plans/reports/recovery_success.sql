-- Landing and recovery attempts and their outcomes.
SELECT launch_year, hardware, landing_type, count(*) AS attempts, count(*) FILTER (outcome) AS recovered,
       count(*) - count(outcome) AS unknown_outcomes, 100::DOUBLE * count(*) FILTER (outcome) / count(*) AS recovery_rate
FROM (SELECT launch_year, 'core' AS hardware, c.landing_type, c.landing_success AS outcome
      FROM stored, unnest(cores) entries(c) WHERE c.landing_attempt
      UNION ALL
      SELECT launch_year, 'fairings', NULL, fairings.recovered FROM stored WHERE fairings.recovery_attempt)
GROUP BY ALL
