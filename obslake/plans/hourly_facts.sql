-- The newest entries with the missing marker as null.
-- uses: newest_entries
SELECT ingested_at, observation_ts AS ts_hour, dt, hour_of_day AS hour, station_id,
    temperatura, humidade, pressao, radiacao, prec_acumulada, intensidade_vento, intensidade_vento_km, id_direcc_vento
FROM (
    SELECT station_id, dt, hour_of_day, observation_ts, ingested_at,
        nullif(COLUMNS(* EXCLUDE (station_id, dt, hour_of_day, observation_ts, ingested_at)), -99)
    FROM newest_entries
)
