-- The keys that the schema lacks, in the stored launches and in those that the feed adds.
WITH kept AS (
    SELECT id, doc FROM flown
    WHERE source = 'feed' AND id NOT IN (SELECT id FROM raw_launches)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY place) = 1
    UNION ALL
    SELECT id, launch_data FROM raw_launches
),
members AS (
    SELECT kept.id, t.path, t.key, t.type, t.value, regexp_replace(t.path, '\[\d+\]', '[]', 'g') AS parent
    FROM kept, json_tree(doc) t
    WHERE t.key IS NOT NULL
)
SELECT id, coalesce(nullif(path[3:], ''), '$') AS parent_path, key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       CASE WHEN json_type = 'string' THEN value ->> '$' END AS text_value,
       CASE WHEN json_type = 'number' THEN value::DOUBLE END AS number_value
FROM members ANTI JOIN (FROM rules WHERE key != '') USING (parent, key)
WHERE parent IN (SELECT parent FROM rules WHERE key != '')
