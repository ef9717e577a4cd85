WITH RECURSIVE nodes AS (
    SELECT request_id, fetched_at, entry.key AS json_path, entry.type AS kind, entry.value
    FROM first_profiles, json_each(result) AS entry
    WHERE json_type(result) = 'OBJECT'
    UNION ALL
    SELECT request_id, fetched_at, json_path || if(kind = 'ARRAY', '[]', '.' || entry.key),
           entry.type, entry.value
    FROM nodes, json_each(nodes.value) AS entry
    WHERE kind IN ('ARRAY', 'OBJECT')
)
SELECT json_path,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 ELSE 'number' END AS json_type,
       count(DISTINCT request_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       json_path IN (
           'name.title', 'name.first', 'name.last', 'gender', 'location.street.number',
           'location.street.name', 'location.city', 'location.country', 'location.postcode',
           'location.coordinates.latitude', 'location.coordinates.longitude', 'email'
       ) AS is_read
FROM nodes
WHERE kind NOT IN ('ARRAY', 'OBJECT')
GROUP BY ALL
