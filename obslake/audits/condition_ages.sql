-- The age and state of each station's latest observation at the time of the last fetch.
-- uses: latest_facts
SELECT station_id, ts_hour, floor(date_diff('microsecond', ts_hour, last_fetch) / 1e6)::BIGINT AS age_s,
    CASE
        WHEN age_s < 0 THEN 'future'
        WHEN age_s > 3 * 3600 THEN 'stale'
        WHEN coalesce(
            intensidade_vento_km, temperatura, radiacao, id_direcc_vento,
            prec_acumulada, intensidade_vento, humidade, pressao
        ) IS NULL THEN 'empty'
        ELSE 'fresh'
    END AS state
FROM (SELECT *, (SELECT max(ingested_at) FROM observations_raw) AS last_fetch FROM latest_facts)
