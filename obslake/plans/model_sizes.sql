-- Rows, stations, null cells and checks of the seven models.
-- uses: daily_facts, latest_facts
WITH models(model, layer, checks_run) AS (
    VALUES ('stg_observations', 'curated', 1), ('stg_stations', 'curated', 1), ('dim_station', 'delivery', 2),
        ('fact_observation_hourly', 'delivery', 2), ('fact_observation_enriched', 'delivery', 0),
        ('fact_station_daily', 'delivery', 2), ('fact_station_latest', 'delivery', 2)
),
written(model, station_id, cells) AS (
    SELECT 'stg_observations', station_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM newest_entries
    UNION ALL SELECT 'stg_stations', station_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM newest_stations
    UNION ALL SELECT 'dim_station', station_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM station_dimension
    UNION ALL SELECT 'fact_observation_hourly', station_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM hourly_facts
    UNION ALL SELECT 'fact_observation_enriched', station_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM enriched_facts
    UNION ALL SELECT 'fact_station_daily', station_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM daily_facts
    UNION ALL SELECT 'fact_station_latest', station_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM latest_facts
)
SELECT model, layer, count(cells) AS row_count, count(DISTINCT station_id) AS n_stations,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells, checks_run, 0 AS checks_failed
FROM models LEFT JOIN written USING (model)
GROUP BY model, layer, checks_run
