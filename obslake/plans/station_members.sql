-- Every station key under a valid time key, with its id if the key is valid.
-- uses: time_members
WITH members AS (
    SELECT ingested_at, payload_sha256, time_key, observation_ts, unnest(json_keys(stations)) AS station_key,
        unnest(json_extract(stations, '$.*')) AS entry, unnest(json_type(stations, '$.*')) AS entry_type
    FROM time_members
    WHERE observation_ts IS NOT NULL AND stations_type = 'OBJECT'
)
SELECT *, CASE WHEN regexp_full_match(station_key, '[0-9]{1,18}') THEN try_cast(station_key AS BIGINT) END AS station_id
FROM members
