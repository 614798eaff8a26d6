-- The models' sizes and the attempt that writes each when the first stops after the hourly facts.
-- uses: model_sizes
SELECT model, if(model IN ('fact_observation_enriched', 'fact_station_daily', 'fact_station_latest'), 2, 1) AS attempt,
    row_count, n_stations, null_cells
FROM model_sizes
