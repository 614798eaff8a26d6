-- Each station's five nearest others.
-- uses: station_distances
SELECT station_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY round(distance_km, 6), neighbour_id))::INTEGER AS place,
    neighbour_id, distance_km
FROM station_distances
QUALIFY place <= 5
