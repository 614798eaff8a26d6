-- The last delivery of each station and time in the reading log, unchanged.
SELECT station_id, observation_ts::DATE AS dt, hour(observation_ts)::INTEGER AS hour_of_day, * EXCLUDE (station_id)
FROM reading_log
QUALIFY 1 = row_number() OVER (PARTITION BY station_id, observation_ts ORDER BY ingested_at DESC)
