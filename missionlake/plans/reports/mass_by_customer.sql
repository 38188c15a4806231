-- Payloads, launches and shared mass per customer.
SELECT customer, count(*) AS payloads, count(DISTINCT id) AS launches,
       count(DISTINCT id) FILTER (NOT success) AS failed_launches,
       sum(p.mass_kg / len(names)) AS attributed_mass_kg
FROM (SELECT id, success, p, if(len(p.customers) = 0, [NULL], list_distinct(p.customers)) AS names
      FROM (SELECT id, success, unnest(payloads) AS p FROM stored)),
     unnest(names) booked(customer)
GROUP BY customer
