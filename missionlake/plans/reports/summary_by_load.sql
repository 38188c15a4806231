-- The summary over all launches stored up to each day of loading.
SELECT DISTINCT ingested_at::DATE AS load_date,
       count(*) OVER (PARTITION BY ingested_at::DATE) AS added,
       count(*) OVER so_far AS total_launches,
       count(*) FILTER (success) OVER so_far AS successful_launches,
       avg(mass) OVER so_far AS average_payload_mass_kg,
       avg(launch_delay_seconds) OVER so_far AS average_launch_delay_seconds
FROM stored
WINDOW so_far AS (ORDER BY ingested_at::DATE)
