-- The hourly facts of the typed history, with 23 and 24 March 2024 taken from the raw documents.
-- uses: hourly_facts, newest_readings
SELECT * FROM hourly_facts WHERE dt BETWEEN '2024-03-23' AND '2024-03-24'
UNION ALL BY NAME
SELECT station_id, dt, hour_of_day AS hour, observation_ts AS ts_hour, ingested_at,
    nullif(COLUMNS(* EXCLUDE (station_id, dt, hour_of_day, observation_ts, ingested_at)), -99)
FROM newest_readings
WHERE dt NOT BETWEEN '2024-03-23' AND '2024-03-24'
