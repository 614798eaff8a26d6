-- The distance between every two stations: by brute force, for checking small data only.
-- uses: station_positions
SELECT a.station_id, b.station_id AS neighbour_id, 2 * 6371 * asin(sqrt(least(1,
    sin(radians(b.latitude - a.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
))) AS distance_km
FROM station_positions AS a JOIN station_positions AS b ON a.station_id <> b.station_id
