-- The runs of hours in which a station has no reading.
WITH covered AS (SELECT DISTINCT station_id, date_trunc('hour', observation_ts) AS ts_hour FROM reading_log),
gaps AS (
    SELECT station_id, ts_hour + INTERVAL 1 HOUR AS first_hour,
        lead(ts_hour) OVER (PARTITION BY station_id ORDER BY ts_hour) AS resumed,
        coalesce(resumed - INTERVAL 1 HOUR, max(ts_hour) OVER ()) AS last_hour
    FROM covered
)
SELECT station_id, first_hour, last_hour, date_diff('hour', first_hour, last_hour) + 1 AS n_hours,
    resumed IS NULL AS ongoing
FROM gaps
WHERE first_hour <= last_hour
