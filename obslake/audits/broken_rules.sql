-- Every reading with each plausibility rule that it breaks.
-- uses: current_readings
WITH limits(rule, least, greatest) AS (
    VALUES ('temperatura', -60, 60), ('humidade', 0, 100), ('pressao', 850, 1100), ('intensidade_vento', 0, 75),
        ('id_direcc_vento', 0, 9), ('prec_acumulada', 0, NULL), ('radiacao', 0, NULL)
),
steps AS (
    SELECT station_id, observation_ts, temperatura,
        temperatura - lag(temperatura) OVER series AS over_previous, lag(observation_ts) OVER series AS previous_ts,
        temperatura - lead(temperatura) OVER series AS over_next, lead(observation_ts) OVER series AS next_ts
    FROM current_readings
    WHERE temperatura IS NOT NULL
    WINDOW series AS (PARTITION BY station_id ORDER BY observation_ts)
)
SELECT station_id, observation_ts, rule, value
FROM current_readings UNPIVOT (value FOR rule IN (
    temperatura, humidade, pressao, intensidade_vento, id_direcc_vento, prec_acumulada, radiacao
)) JOIN limits USING (rule)
WHERE value < limits.least OR value > limits.greatest
UNION ALL
SELECT station_id, observation_ts, 'wind_units', intensidade_vento_km
FROM current_readings
WHERE abs(intensidade_vento_km - 3.6 * intensidade_vento) > 0.55
UNION ALL
SELECT station_id, observation_ts, 'spike', temperatura
FROM steps
WHERE previous_ts >= observation_ts - INTERVAL 1 HOUR AND next_ts <= observation_ts + INTERVAL 1 HOUR
    AND (over_previous > 8.05 AND over_next > 8.05 OR over_previous < -8.05 AND over_next < -8.05)
