-- The terms that the DuckDB statements share, as common table expressions. Only those in use are run.

-- Pages and fetches.
landed_pages AS (
    SELECT fetch_id, page_no, run_no, body, count(*) AS copies,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_body'
                WHEN json_type(body) != 'OBJECT' OR json_type(body, '$.docs') != 'ARRAY' THEN 'bad_body'
                WHEN json_extract(body, '$.hasNextPage')::VARCHAR = 'true' THEN 'continues'
                ELSE 'complete' END AS status
    FROM api_pages
    GROUP BY fetch_id, page_no, run_no, http_status, body
),
fetches AS (
    SELECT fetch_id, wanted.run_no, min(page_no)::INT AS stop_page,
           arg_min(coalesce(status, 'missing_page'), page_no) AS status
    FROM (SELECT fetch_id, run_no, unnest(range(1, count(*) + 2)) AS page_no
          FROM landed_pages GROUP BY fetch_id, run_no) wanted
    LEFT JOIN landed_pages USING (fetch_id, page_no)
    WHERE status IS DISTINCT FROM 'continues'
    GROUP BY ALL
),
page_documents AS (
    SELECT fetch_id, page_no, run_no, (generate_subscripts(docs, 1) - 1)::INT AS doc_index,
           coalesce(unnest(docs)::VARCHAR, 'null') AS doc
    FROM (SELECT fetch_id, page_no, p.run_no,
                 CASE WHEN json_valid(body) THEN json_extract(body, '$.docs[*]') END AS docs
          FROM landed_pages p JOIN fetches f USING (fetch_id)
          WHERE f.status = 'complete' AND page_no BETWEEN 1 AND stop_page)
),

-- Documents of both sources. Their place sorts them in order of delivery or arrival.
delivered AS (
    SELECT 'pages' AS source, [run_no, fetch_id, page_no, doc_index]::BIGINT[] AS place, run_no,
           NULL AS doc_id, doc
    FROM page_documents
    UNION ALL
    SELECT 'feed', [epoch_us(received_at), doc_id], run_no, doc_id, doc FROM launch_docs
),
objects AS (
    SELECT place, CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS object
    FROM delivered
),
nodes AS (
    SELECT place, regexp_replace(t.fullkey, '\[\d+\]', '[]', 'g') AS path, t.type, t.value,
           CASE WHEN t.type NOT IN ('OBJECT', 'ARRAY') THEN t.value ->> '$' END AS spelling,
           CASE WHEN t.type = 'VARCHAR' THEN spelling END AS text,
           CASE WHEN t.type = 'BOOLEAN' THEN (spelling = 'true')::INT::VARCHAR
                WHEN regexp_full_match(spelling, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN spelling
           END AS digits,
           CASE WHEN isfinite(try_cast(digits AS DOUBLE)) THEN digits::DOUBLE END AS number,
           CASE WHEN number = floor(number) THEN try_cast(digits AS BIGINT) END AS whole,
           CASE WHEN t.type != 'VARCHAR' THEN CASE number WHEN 1 THEN true WHEN 0 THEN false END
                WHEN lower(text) IN ('1', 't', 'true', 'y', 'yes', 'on') THEN true
                WHEN lower(text) IN ('0', 'f', 'false', 'n', 'no', 'off') THEN false
           END AS truth
    FROM objects, json_tree(object) t
),
rules AS (
    SELECT parent, kind, presence, unnest(string_split(keys, ' ')) AS key,
           parent || CASE WHEN key = '' THEN '[]' ELSE '.' || key END AS path
    FROM (VALUES
        ('$', 'text', 'required', 'id name rocket launchpad date_utc date_local date_precision'),
        ('$', 'integer', 'required', 'flight_number date_unix'),
        ('$', 'boolean', 'required', 'upcoming net tbd auto_update'),
        ('$', 'object', 'required', 'links'),
        ('$', 'text', 'optional', 'static_fire_date_utc details launch_library_id'),
        ('$', 'integer', 'optional', 'static_fire_date_unix window launch_delay_seconds'),
        ('$', 'boolean', 'optional', 'success'),
        ('$', 'object', 'optional', 'fairings'),
        ('$', 'list', 'not null', 'payloads cores ships capsules failures crew'),
        ('$.payloads', 'object', 'not null', ''),
        ('$.cores', 'object', 'not null', ''),
        ('$.ships', 'text', 'not null', ''),
        ('$.capsules', 'text', 'not null', ''),
        ('$.payloads[]', 'text', 'required', 'id name'),
        ('$.payloads[]', 'text', 'optional', 'type orbit'),
        ('$.payloads[]', 'number', 'optional', 'mass_kg mass_lbs'),
        ('$.payloads[]', 'list', 'not null', 'customers nationalities manufacturers'),
        ('$.payloads[].customers', 'text', 'not null', ''),
        ('$.payloads[].nationalities', 'text', 'not null', ''),
        ('$.payloads[].manufacturers', 'text', 'not null', ''),
        ('$.cores[]', 'text', 'optional', 'core landing_type landpad'),
        ('$.cores[]', 'integer', 'optional', 'flight'),
        ('$.cores[]', 'boolean', 'optional', 'gridfins legs reused landing_attempt landing_success'),
        ('$.fairings', 'boolean', 'optional', 'reused recovery_attempt recovered'),
        ('$.fairings', 'list', 'not null', 'ships'),
        ('$.fairings.ships', 'text', 'not null', ''),
        ('$.links', 'object', 'required', 'patch reddit flickr'),
        ('$.links', 'text', 'optional', 'presskit webcast youtube_id article wikipedia'),
        ('$.links.patch', 'text', 'optional', 'small large'),
        ('$.links.reddit', 'text', 'optional', 'campaign launch media recovery'),
        ('$.links.flickr', 'list', 'not null', 'small original'),
        ('$.links.flickr.small', 'text', 'not null', ''),
        ('$.links.flickr.original', 'text', 'not null', '')
    ) groups(parent, kind, presence, keys)
),

-- The stored documents, parsed.
parsed AS (
    SELECT id, make_timestamp(epoch_us(ingested_at)) AS ingested_at, launch_data,
           unnest(from_json(launch_data, '{
               "name": "VARCHAR", "rocket": "VARCHAR", "launchpad": "VARCHAR", "success": "BOOLEAN",
               "flight_number": "BIGINT", "window": "BIGINT", "date_utc": "VARCHAR", "date_local": "VARCHAR",
               "date_unix": "BIGINT", "static_fire_date_utc": "VARCHAR", "static_fire_date_unix": "BIGINT",
               "payloads": [{"id": "VARCHAR", "name": "VARCHAR", "type": "VARCHAR", "orbit": "VARCHAR",
                             "mass_kg": "DOUBLE", "customers": ["VARCHAR"]}],
               "cores": [{"core": "VARCHAR", "flight": "BIGINT", "landing_type": "VARCHAR",
                          "landing_attempt": "BOOLEAN", "landing_success": "BOOLEAN"}],
               "fairings": {"recovery_attempt": "BOOLEAN", "recovered": "BOOLEAN"},
               "capsules": ["VARCHAR"], "failures": ["JSON"], "crew": ["JSON"]}'))
    FROM raw_launches
),

-- Every readable date text, with its instant and whether it names a zone.
date_parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-]\d\d:[0-5]\d)?)?$',
        ['on_day', 'at_clock', 'in_zone']))
    FROM (SELECT unnest([date_utc, date_local, static_fire_date_utc]) AS text FROM parsed
          UNION SELECT unnest([date_utc, static_fire_date_utc]) FROM launch_records
          UNION SELECT text FROM nodes WHERE path IN ('$.date_utc', '$.static_fire_date_utc'))
),
dates AS (
    SELECT text, in_zone != '' AS has_zone,
           CASE WHEN length(in_zone) = 6
                THEN in_zone[1:3]::INT * 60 + (in_zone[1] || in_zone[5:6])::INT ELSE 0 END AS minutes_east,
           try_cast(on_day || ' ' || coalesce(nullif(at_clock, ''), '00:00:00') AS TIMESTAMP)
               - to_minutes(minutes_east) AS instant
    FROM date_parts
    WHERE instant IS NOT NULL AND abs(minutes_east) <= 18 * 60 AND on_day NOT LIKE '0000%'
),

-- Validation.
breaches AS (
    SELECT place, path[3:] AS field_path, CASE WHEN type = 'NULL' THEN 'null' ELSE 'wrong_type' END AS problem
    FROM nodes JOIN rules USING (path)
    WHERE CASE WHEN type = 'NULL' THEN presence != 'optional' ELSE NOT CASE kind
        WHEN 'text' THEN type = 'VARCHAR' WHEN 'number' THEN number IS NOT NULL
        WHEN 'integer' THEN whole IS NOT NULL WHEN 'boolean' THEN truth IS NOT NULL
        WHEN 'object' THEN type = 'OBJECT' WHEN 'list' THEN type = 'ARRAY' END END
    UNION
    SELECT place, rules.path[3:], 'missing'
    FROM nodes JOIN rules ON parent = nodes.path
    WHERE type = 'OBJECT' AND presence = 'required' AND NOT list_contains(json_keys(value), key)
    UNION
    SELECT place, 'date_utc', 'unreadable_date'
    FROM nodes WHERE path = '$.date_utc' AND type = 'VARCHAR' AND text NOT IN (SELECT text FROM dates)
    UNION
    SELECT place, '$', 'malformed' FROM objects WHERE object IS NULL
),
document_values AS (
    SELECT place,
           max(text) FILTER (path = '$.id') AS id,
           max(text) FILTER (path = '$.name') AS name,
           max(text) FILTER (path = '$.launchpad') AS launchpad,
           max(text) FILTER (path = '$.date_utc') AS date_utc,
           max(text) FILTER (path = '$.static_fire_date_utc') AS static_fire_date_utc,
           max(whole) FILTER (path = '$.flight_number') AS flight_number,
           max(whole) FILTER (path = '$.window') AS window_seconds,
           max(truth) FILTER (path = '$.upcoming') AS upcoming,
           max(truth) FILTER (path = '$.success') AS success,
           (count(*) FILTER (path = '$.payloads[]'))::INT AS payload_count,
           sum(number) FILTER (path = '$.payloads[].mass_kg') AS mass
    FROM nodes GROUP BY place
),
checked AS (
    SELECT delivered.*, v.* EXCLUDE (place), launch.instant AS launch_time, fire.instant AS fire_time,
           CASE WHEN launch.has_zone = fire.has_zone THEN date_sub('second', fire.instant, launch.instant) END
               AS launch_delay_seconds,
           CASE WHEN v.place IS NULL THEN 'malformed'
                WHEN delivered.place IN (SELECT place FROM breaches) THEN 'invalid' ELSE 'valid' END AS status
    FROM delivered
    LEFT JOIN document_values v ON v.place = delivered.place
    LEFT JOIN dates launch ON launch.text = date_utc
    LEFT JOIN dates fire ON fire.text = static_fire_date_utc
),
flown AS (SELECT * FROM checked WHERE status = 'valid' AND NOT upcoming),

-- The feed documents whose payloads are bare ids, and whether the payload records mend them.
named_payloads AS (
    SELECT place, count(*)::INT AS ids, count(payload_id) AS known, sum(mass_kg) AS known_mass,
           bool_and(payload_name IS NOT NULL AND NOT list_contains(
               [name IS NULL FOR name IN list_concat(customers, nationalities, manufacturers)], true)) AS are_sound
    FROM nodes LEFT JOIN payload_records ON payload_id = text
    WHERE path = '$.payloads[]'
    GROUP BY place
    HAVING bool_and(type = 'VARCHAR')
),
repairs AS (
    SELECT checked.*, ids, known_mass,
           CASE WHEN known < ids THEN 'unresolved'
                WHEN are_sound IS NOT FALSE AND other_breaches IS NULL THEN 'repaired'
                ELSE 'invalid' END AS outcome
    FROM checked JOIN named_payloads USING (place)
    LEFT JOIN (SELECT place, count(*) AS other_breaches FROM breaches WHERE field_path != 'payloads[]' GROUP BY place)
        USING (place)
    WHERE source = 'feed'
),

-- The store, and what an incremental load adds to it from either source.
stored AS (
    SELECT parsed.*, launch.instant AS launch_time, fire.instant AS fire_time,
           year(launch.instant)::INT AS launch_year,
           list_sum([p.mass_kg FOR p IN payloads]) AS mass,
           CASE WHEN launch.has_zone = fire.has_zone THEN date_sub('second', fire.instant, launch.instant) END
               AS launch_delay_seconds
    FROM parsed
    LEFT JOIN dates launch ON launch.text = date_utc
    LEFT JOIN dates fire ON fire.text = static_fire_date_utc
),
dated AS (SELECT * FROM stored WHERE launch_time IS NOT NULL),
high_water AS (SELECT max(launch_time) AS mark FROM stored),
added AS (
    SELECT flown.* FROM flown, high_water
    WHERE coalesce(launch_time > mark, true) AND id NOT IN (SELECT id FROM stored)
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY place) = 1
),
hardware AS (
    SELECT id, 'core' AS kind, piece FROM stored, unnest([c.core FOR c IN cores]) u(piece) WHERE piece IS NOT NULL
    UNION SELECT id, 'capsule', unnest(capsules) FROM stored
),
linked AS (SELECT DISTINCT a.id, b.id AS other FROM hardware a JOIN hardware b USING (kind, piece)),

-- The source's versions, each once.
versions AS (
    SELECT DISTINCT r.* REPLACE (make_timestamp(epoch_us(received_at)) AS received_at), instant AS launch_time
    FROM launch_records r LEFT JOIN dates ON text = date_utc
),
latest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY received_at DESC, record_id DESC) = 1
),
latest_flown AS (
    SELECT * FROM versions WHERE NOT upcoming
    QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY received_at DESC, record_id DESC) = 1
)
