-- Which measures each station delivers, from when to when, and whether it still does.
-- uses: current_readings
SELECT station_id, measure, count(value) AS n_values, count(value) / count(*) AS share,
    min(observation_ts) FILTER (value IS NOT NULL) AS first_ts,
    max(observation_ts) FILTER (value IS NOT NULL) AS last_ts,
    CASE
        WHEN n_values = 0 THEN 'absent'
        WHEN max(observation_ts) > last_ts + INTERVAL 24 HOUR THEN 'lapsed'
        ELSE 'active'
    END AS state
FROM current_readings UNPIVOT INCLUDE NULLS (value FOR measure IN (
    intensidade_vento_km, temperatura, radiacao, id_direcc_vento, prec_acumulada, intensidade_vento, humidade, pressao
))
GROUP BY station_id, measure
