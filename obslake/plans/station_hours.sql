-- Each station's last current reading in every clock hour.
-- uses: current_readings
SELECT *, date_trunc('hour', observation_ts)::TIMESTAMP AS ts_hour
FROM current_readings
QUALIFY observation_ts = max(observation_ts) OVER (PARTITION BY station_id, ts_hour)
