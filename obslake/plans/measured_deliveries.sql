-- Every distinct delivery, with the missing marker, NaN and infinities as null.
SELECT station_id, observation_ts, ingested_at, observation_ts::DATE AS dt,
    nullif(nullif(nullif(nullif(
        COLUMNS(* EXCLUDE (station_id, observation_ts, ingested_at)),
        -99), 'nan'::DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)
FROM (SELECT DISTINCT * FROM reading_log)
