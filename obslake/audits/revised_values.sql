-- Every measure that a delivery changed.
-- uses: measured_deliveries
WITH compared AS (
    SELECT station_id, observation_ts, ingested_at, measure, lag(ingested_at) OVER loads AS previous_ingested_at,
        lag(value) OVER loads AS old_value, value AS new_value
    FROM measured_deliveries UNPIVOT INCLUDE NULLS (value FOR measure IN (
        intensidade_vento_km, temperatura, radiacao, id_direcc_vento,
        prec_acumulada, intensidade_vento, humidade, pressao
    ))
    WINDOW loads AS (PARTITION BY station_id, observation_ts, measure ORDER BY ingested_at)
)
SELECT *,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'corrected' END AS change
FROM compared
WHERE previous_ingested_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
