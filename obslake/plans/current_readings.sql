-- The last delivery of each station and time, with null for whatever was not measured.
-- uses: measured_deliveries
SELECT * FROM measured_deliveries QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY station_id, observation_ts)
