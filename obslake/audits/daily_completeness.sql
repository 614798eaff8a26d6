-- The hours that each station reported on every date of its life.
-- uses: current_readings
WITH lives AS (SELECT station_id, min(dt) AS first_dt, max(dt) AS last_dt FROM current_readings GROUP BY ALL),
calendar AS (SELECT DISTINCT dt FROM current_readings),
expected AS (SELECT station_id, dt FROM lives JOIN calendar ON dt BETWEEN first_dt AND last_dt)
SELECT station_id, dt, count(DISTINCT hour(observation_ts))::INTEGER AS hours_reported,
    (count(DISTINCT hour(observation_ts)) FILTER (temperatura IS NOT NULL))::INTEGER AS temp_hours,
    (count(DISTINCT hour(observation_ts)) FILTER (prec_acumulada IS NOT NULL))::INTEGER AS prec_hours,
    hours_reported / 24 AS completeness
FROM expected LEFT JOIN current_readings USING (station_id, dt)
GROUP BY station_id, dt
