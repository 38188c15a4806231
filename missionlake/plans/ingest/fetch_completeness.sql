-- How each fetch ended, and what it brought.
SELECT fetch_id, f.run_no, f.status, stop_page, count(*) AS pages_landed, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (page_no > stop_page) AS ignored_pages,
       (SELECT count(*) FROM page_documents d WHERE d.fetch_id = f.fetch_id) AS documents
FROM fetches f JOIN landed_pages USING (fetch_id)
GROUP BY fetch_id, f.run_no, f.status, stop_page
