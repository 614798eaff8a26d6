-- One current row per station.
-- uses: newest_stations
SELECT station_id, station_name, longitude, latitude, dt AS valid_from_dt, NULL::DATE AS valid_to_dt, true AS is_current
FROM newest_stations
