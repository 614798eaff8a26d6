-- What a backfill of 23 and 24 March 2024 from the raw log would do to the typed history.
-- uses: newest_readings, newest_entries
WITH sides AS (
    SELECT side, dt, station_id, observation_ts, [
        nullif(value, -99) FOR value IN [
            intensidade_vento_km, temperatura, radiacao, id_direcc_vento,
            prec_acumulada, intensidade_vento, humidade, pressao
        ]
    ] AS measures
    FROM (SELECT 'old' AS side, * FROM newest_readings UNION ALL BY NAME SELECT 'new' AS side, * FROM newest_entries)
    WHERE dt BETWEEN '2024-03-23' AND '2024-03-24'
),
effects AS (
    SELECT dt, station_id, CASE
        WHEN bool_and(side = 'new') THEN 'new'
        WHEN bool_and(side = 'old') THEN 'lost'
        WHEN count(DISTINCT measures) = 1 THEN 'confirmed'
        ELSE 'revised'
    END AS effect
    FROM sides
    GROUP BY dt, station_id, observation_ts
)
SELECT dt, effect, count(*) AS n_readings, count(DISTINCT station_id) AS n_stations FROM effects GROUP BY ALL
