-- Whatever stands under valid time and station keys, JSON nulls included, with its measures.
-- uses: station_members
WITH numbered AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END
        FOR text IN json_extract_string(entry, [
            '$.intensidadeVentoKM', '$.temperatura', '$.radiacao', '$.idDireccVento',
            '$.precAcumulada', '$.intensidadeVento', '$.humidade', '$.pressao'
        ])
    ] AS numbers
    FROM station_members
    WHERE station_id IS NOT NULL
)
SELECT station_id, observation_ts::DATE AS dt, hour(observation_ts)::INTEGER AS hour_of_day, observation_ts,
    numbers[1] AS intensidade_vento_km, numbers[2] AS temperatura, numbers[3] AS radiacao,
    CASE WHEN numbers[4] = floor(numbers[4]) THEN try_cast(numbers[4] AS INTEGER) END AS id_direcc_vento,
    numbers[5] AS prec_acumulada, numbers[6] AS intensidade_vento, numbers[7] AS humidade, numbers[8] AS pressao,
    ingested_at, struct_pack(payload_sha256, time_key, station_key, entry, entry_type) AS origin
FROM numbered
