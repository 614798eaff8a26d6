-- Each station's latest reading as known at the end of every day on which it delivered.
-- uses: measured_deliveries
SELECT station_id, as_of_dt, observation_ts, ingested_at, temperatura, prec_acumulada
FROM (SELECT DISTINCT station_id, ingested_at::DATE AS as_of_dt FROM reading_log)
JOIN measured_deliveries USING (station_id)
WHERE ingested_at::DATE <= as_of_dt
QUALIFY 1 = row_number() OVER (PARTITION BY station_id, as_of_dt ORDER BY observation_ts DESC, ingested_at DESC)
