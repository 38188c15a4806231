-- The documents of the complete fetches, without their text, whose spacing and key order are open.
SELECT fetch_id, page_no, doc_index, run_no,
       CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> '$.id' END AS launch_id,
       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS launch_name
FROM page_documents
