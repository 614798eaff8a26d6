-- The weighted mean of the daily temperatures within 30 km of each quarter-degree node.
-- uses: station_days, station_positions
WITH grid_rows AS (
    SELECT *, unnest(generate_series(floor(latitude * 4)::INTEGER - 2, ceil(latitude * 4)::INTEGER + 2)) AS grid_y
    FROM station_positions
),
nodes AS (
    SELECT station_id, grid_x, grid_y, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(grid_y / 4 - latitude) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(grid_y / 4)) * sin(radians(grid_x / 4 - longitude) / 2) ^ 2
    ))) AS distance_km
    FROM (SELECT *, unnest(range(-720, 720)) AS grid_x FROM grid_rows WHERE abs(grid_y) <= 360)
)
SELECT dt, grid_x::INTEGER AS grid_x, grid_y::INTEGER AS grid_y, count(*) AS n_stations,
    sum(day_mean / greatest(distance_km, 1) ^ 2) / sum(1 / greatest(distance_km, 1) ^ 2) AS temp_avg
FROM station_days JOIN nodes USING (station_id)
WHERE distance_km <= 30 AND day_mean IS NOT NULL
GROUP BY ALL
