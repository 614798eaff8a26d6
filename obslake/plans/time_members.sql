-- Every time key of every usable observation document, with its time if the key is valid.
-- uses: document_shapes
WITH members AS (
    SELECT ingested_at, sha256(payload) AS payload_sha256, unnest(json_keys(document)) AS time_key,
        unnest(json_extract(document, '$.*')) AS stations, unnest(json_type(document, '$.*')) AS stations_type
    FROM observations_raw JOIN document_shapes USING (payload)
    WHERE shape = 'OBJECT'
)
SELECT *, CASE WHEN regexp_full_match(time_key, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
    AND time_key NOT LIKE '0000%' THEN try_cast(time_key AS TIMESTAMP) END AS observation_ts
FROM members
