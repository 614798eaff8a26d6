-- Hours whose departure from the station's mean is far from the neighbours' median departure.
-- uses: station_hours, station_distances
WITH departures AS (
    SELECT station_id, ts_hour, temperatura, temperatura - avg(temperatura) OVER (PARTITION BY station_id) AS departure
    FROM station_hours
    WHERE temperatura IS NOT NULL
)
SELECT own.*, count(*) AS n_neighbours, median(other.departure) AS neighbour_median
FROM departures AS own
JOIN station_distances USING (station_id)
JOIN departures AS other ON other.station_id = neighbour_id AND other.ts_hour = own.ts_hour
WHERE distance_km <= 30
GROUP BY own.station_id, own.ts_hour, own.temperatura, own.departure
HAVING n_neighbours >= 3 AND abs(own.departure - neighbour_median) > 8
