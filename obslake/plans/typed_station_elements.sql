-- Every element of every distinct usable station list, and whether the list is its day's newest.
-- uses: document_shapes
WITH lists AS (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY ingested_at DESC, payload DESC) = 1 AS in_newest_list
    FROM (SELECT DISTINCT * FROM stations_raw)
),
features AS (
    SELECT dt, ingested_at, in_newest_list, unnest(range(json_array_length(document)::BIGINT))::INTEGER AS element_pos,
        unnest(json_extract(document, '$[*]')) AS feature
    FROM lists JOIN document_shapes USING (payload)
    WHERE shape = 'ARRAY'
),
elements AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
        FOR text IN json_extract_string(
            feature, ['$.properties.idEstacao', '$.geometry.coordinates[0]', '$.geometry.coordinates[1]']
        )
    ] AS numbers
    FROM features
)
SELECT dt, ingested_at, element_pos,
    CASE WHEN numbers[1] = floor(numbers[1]) THEN try_cast(numbers[1] AS INTEGER) END AS station_id,
    CASE WHEN json_type(feature, '$.properties.localEstacao') NOT IN ('OBJECT', 'ARRAY')
        THEN json_extract_string(feature, '$.properties.localEstacao') END AS station_name,
    numbers[2] AS longitude, numbers[3] AS latitude, in_newest_list
FROM elements
