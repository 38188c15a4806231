-- Each pad's years against the year before.
WITH years AS (
    SELECT launchpad, launch_year::INT AS launch_year, count(id) AS launches,
           100::DOUBLE * count(*) FILTER (success) / nullif(count(id), 0) AS success_rate
    FROM (SELECT launchpad, unnest(range(min(launch_year), max(launch_year) + 1)) AS launch_year
          FROM dated GROUP BY launchpad)
    LEFT JOIN dated USING (launchpad, launch_year)
    GROUP BY ALL
)
SELECT this.*, before.launches AS previous_launches, before.success_rate AS previous_success_rate,
       100::DOUBLE * (this.launches - before.launches) / nullif(before.launches, 0) AS growth_percent,
       (sum(this.launches) OVER (PARTITION BY this.launchpad ORDER BY this.launch_year))::BIGINT AS cumulative_launches
FROM years this
LEFT JOIN years before ON before.launchpad = this.launchpad AND before.launch_year = this.launch_year - 1
