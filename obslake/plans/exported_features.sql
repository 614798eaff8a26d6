-- The current conditions as they come back from the map export.
-- uses: latest_facts
SELECT station_id, station_name, if(latitude IS NULL, NULL, longitude) AS longitude,
    if(longitude IS NULL, NULL, latitude) AS latitude, ts_hour, temperatura, wind_dir_label, has_precip
FROM latest_facts
