-- Every fault in the raw observation documents.
-- uses: typed_members
SELECT ingested_at, if(shape IS NULL, 'unreadable', 'wrong_shape') AS reason,
    NULL::VARCHAR AS time_key, NULL::VARCHAR AS station_key, NULL::VARCHAR AS field
FROM observations_raw LEFT JOIN document_shapes USING (payload)
WHERE shape IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT ingested_at, if(observation_ts IS NULL, 'bad_time_key', 'bad_time_value'), time_key, NULL, NULL
FROM time_members
WHERE observation_ts IS NULL OR stations_type NOT IN ('OBJECT', 'NULL')
UNION ALL
SELECT ingested_at, 'bad_station_key', time_key, station_key, NULL
FROM station_members
WHERE station_id IS NULL AND entry_type <> 'NULL'
UNION ALL
SELECT ingested_at, 'bad_number', origin.time_key, origin.station_key, field
FROM (
    SELECT ingested_at, origin,
        unnest(['intensidadeVentoKM', 'temperatura', 'radiacao', 'idDireccVento',
            'precAcumulada', 'intensidadeVento', 'humidade', 'pressao']) AS field,
        unnest([intensidade_vento_km, temperatura, radiacao, id_direcc_vento,
            prec_acumulada, intensidade_vento, humidade, pressao]) AS measure
    FROM typed_members
)
WHERE measure IS NULL AND json_type(origin.entry, '$.' || field) <> 'NULL'
