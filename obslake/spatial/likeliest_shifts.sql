-- Each station's best single step in its daily difference from its neighbours.
-- uses: station_days, station_distances
WITH differences AS (
    SELECT own.station_id, own.dt, own.day_mean - avg(other.day_mean) AS difference
    FROM station_days AS own
    JOIN station_distances USING (station_id)
    JOIN station_days AS other ON other.station_id = neighbour_id AND other.dt = own.dt
    WHERE distance_km <= 30 AND own.temp_hours >= 20 AND other.temp_hours >= 20
    GROUP BY own.station_id, own.dt, own.day_mean
),
splits AS (
    SELECT station_id, count(*) AS n_days, split.dt AS break_dt, count(*) FILTER (day.dt < split.dt) AS k,
        avg(day.difference) FILTER (day.dt >= split.dt) - avg(day.difference) FILTER (day.dt < split.dt) AS shift
    FROM differences AS split JOIN differences AS day USING (station_id)
    GROUP BY station_id, split.dt
)
SELECT station_id, n_days, break_dt, shift
FROM splits
WHERE n_days >= 10 AND k BETWEEN 3 AND n_days - 3
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id ORDER BY round(k * (n_days - k) * shift * shift, 9) DESC, break_dt
)
