-- How the temperatures of each two stations within 30 km compare.
-- uses: station_hours, station_distances
SELECT a.station_id AS station_a, b.station_id AS station_b, distance_km, count(*) AS n_hours,
    CASE WHEN min(a.temperatura) < max(a.temperatura) AND min(b.temperatura) < max(b.temperatura)
        THEN corr(a.temperatura, b.temperatura) END AS correlation,
    avg(abs(a.temperatura - b.temperatura)) AS mean_abs_diff
FROM station_hours AS a
JOIN station_distances USING (station_id)
JOIN station_hours AS b ON b.station_id = neighbour_id AND b.ts_hour = a.ts_hour
WHERE distance_km <= 30 AND a.station_id < b.station_id AND a.temperatura IS NOT NULL AND b.temperatura IS NOT NULL
GROUP BY station_a, station_b, distance_km
HAVING n_hours >= 24
