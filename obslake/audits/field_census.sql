-- The fields and JSON types of the observation entries.
-- uses: station_members
WITH members AS (
    SELECT station_id, ingested_at, unnest(json_keys(entry)) AS field, unnest(json_type(entry, '$.*')) AS kind
    FROM station_members
    WHERE station_id IS NOT NULL AND entry_type = 'OBJECT'
)
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS n_values, count(DISTINCT station_id) AS n_stations,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
    field IN ('intensidadeVentoKM', 'temperatura', 'radiacao', 'idDireccVento',
        'precAcumulada', 'intensidadeVento', 'humidade', 'pressao') AS is_known
FROM members
GROUP BY ALL
