-- The launch ids of the feed that had a document rejected.
WITH rejections AS (
    SELECT id, place, doc_id, string_agg(field_path || ':' || problem, ' ' ORDER BY field_path || ':' || problem) AS reason
    FROM checked JOIN breaches USING (place)
    WHERE source = 'feed' AND id IS NOT NULL
    GROUP BY ALL
),
reports AS (SELECT id, count(*) AS reported FROM flown WHERE source = 'feed' GROUP BY id)
SELECT id,
       CASE WHEN id IN (SELECT id FROM raw_launches) THEN 'stored' WHEN reported > 0 THEN 'recovered' ELSE 'lost' END AS fate,
       count(*) AS rejections, coalesce(reported, 0) AS valid_reports,
       last(doc_id ORDER BY place) AS last_doc_id, last(reason ORDER BY place) AS last_reason
FROM rejections LEFT JOIN reports USING (id)
GROUP BY id, reported
