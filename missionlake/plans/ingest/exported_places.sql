-- The place of each launch after 2020-01-01 in pages of fifty.
SELECT launch_id, flight_number, place // 50 + 1 AS page_no, (place % 50)::INT AS doc_index,
       place // 50 < max(place) OVER () // 50 AS has_next_page
FROM (SELECT *, row_number() OVER (ORDER BY flight_number NULLS LAST, launch_id) - 1 AS place
      FROM latest WHERE launch_time > TIMESTAMP '2020-01-01')
