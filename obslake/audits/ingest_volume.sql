-- The volume of the raw logs per feed and hour.
-- uses: document_shapes
WITH logged AS (
    SELECT 'observations' AS feed, 'OBJECT' AS wanted, dt, hour, payload FROM observations_raw
    UNION ALL SELECT 'stations', 'ARRAY', dt, strftime(ingested_at, '%H'), payload FROM stations_raw
)
SELECT feed, dt, hour, count(*) AS n_documents, sum(length(payload))::BIGINT AS n_chars,
    sum(strlen(payload))::BIGINT AS n_bytes, count(*) FILTER (shape IS DISTINCT FROM wanted) AS n_unusable,
    (sum(coalesce(json_array_length(document), 0)) FILTER (feed = 'stations'))::BIGINT AS n_stations
FROM logged LEFT JOIN document_shapes USING (payload)
GROUP BY feed, dt, hour
