-- Each station-hour's figures over the 24 hours up to it.
-- uses: station_hours
SELECT hour.station_id, hour.ts_hour, count(*)::INTEGER AS n_hours, sum(past.prec_acumulada) AS prec_24h,
    min(past.temperatura) AS temp_min_24h, max(past.temperatura) AS temp_max_24h, avg(past.temperatura) AS temp_avg_24h,
    max(hour.pressao - past.pressao) FILTER (age = 3) AS pressure_change_3h
FROM (SELECT *, unnest(range(24)) AS age FROM station_hours) AS hour
JOIN station_hours AS past ON past.station_id = hour.station_id AND past.ts_hour = hour.ts_hour - to_hours(age)
GROUP BY hour.station_id, hour.ts_hour
