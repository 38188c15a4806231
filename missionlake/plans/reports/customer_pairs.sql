-- The customers that share launches.
WITH aboard AS (
    SELECT *, count(*) OVER (PARTITION BY customer) AS launches
    FROM (SELECT DISTINCT id, unnest(flatten([p.customers FOR p IN payloads])) AS customer FROM stored)
)
SELECT a.customer AS customer_a, b.customer AS customer_b, count(*) AS shared_launches,
       a.launches AS launches_a, b.launches AS launches_b,
       count(*) / (a.launches + b.launches - count(*)) AS overlap
FROM aboard a JOIN aboard b ON a.id = b.id AND a.customer < b.customer
GROUP BY a.customer, b.customer, a.launches, b.launches
