-- Temperature and rain per station and date, from the hourly series.
-- uses: station_hours
SELECT station_id, dt, count(temperatura) AS temp_hours, avg(temperatura) AS day_mean, min(temperatura) AS day_min,
    max(temperatura) AS day_max, sum(prec_acumulada) AS day_rain, bool_or(prec_acumulada > 0) AS is_wet
FROM station_hours
GROUP BY ALL
