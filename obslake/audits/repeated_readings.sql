-- Readings with several rows in the log.
SELECT station_id, observation_ts, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_loads,
    count(DISTINCT (intensidade_vento_km, temperatura, radiacao, id_direcc_vento,
        prec_acumulada, intensidade_vento, humidade, pressao)) AS n_contents
FROM reading_log
GROUP BY ALL
HAVING count(*) > 1
