-- Each station's runs of rainy hours.
-- uses: station_hours
WITH numbered AS (
    SELECT *, ts_hour - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY ts_hour)) AS run
    FROM station_hours
    WHERE prec_acumulada > 0
)
SELECT station_id, min(ts_hour) AS first_hour, max(ts_hour) AS last_hour, count(*) AS n_hours,
    sum(prec_acumulada) AS prec_sum, max(prec_acumulada) AS prec_max,
    first(ts_hour ORDER BY prec_acumulada DESC, ts_hour) AS peak_hour
FROM numbered
GROUP BY station_id, run
