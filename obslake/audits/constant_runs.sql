-- Runs of six or more hours with one temperature.
-- uses: station_hours
WITH numbered AS (
    SELECT *, ts_hour - to_hours(row_number() OVER (PARTITION BY station_id, temperatura ORDER BY ts_hour)) AS run
    FROM station_hours
    WHERE temperatura IS NOT NULL
)
SELECT station_id, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour, count(*) AS n_hours, temperatura
FROM numbered
GROUP BY station_id, temperatura, run
HAVING count(*) >= 6
