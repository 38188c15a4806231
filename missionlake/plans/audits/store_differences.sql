-- The launches on which store and source disagree.
SELECT coalesce(s.id, launch_id) AS id,
       CASE WHEN s.id IS NULL THEN 'missing_in_store' WHEN launch_id IS NULL THEN 'missing_in_source'
            ELSE 'changed' END AS status,
       CASE WHEN status = 'changed' THEN concat_ws(',',
           if(s.date_utc IS DISTINCT FROM v.date_utc, 'date_utc', NULL),
           if(s.flight_number IS DISTINCT FROM v.flight_number, 'flight_number', NULL),
           if(s.launchpad IS DISTINCT FROM v.launchpad, 'launchpad', NULL),
           if(s.name IS DISTINCT FROM launch_name, 'name', NULL),
           if([p.id FOR p IN payloads] IS DISTINCT FROM coalesce(payload_ids, []), 'payloads', NULL),
           if(s.rocket IS DISTINCT FROM v.rocket, 'rocket', NULL),
           if(s.success IS DISTINCT FROM v.success, 'success', NULL)) END AS changed_fields,
       record_id
FROM stored s FULL JOIN latest_flown v ON s.id = launch_id
WHERE changed_fields IS DISTINCT FROM ''
