-- Each reading with its station's listing as of the day of the observation.
-- uses: current_readings, daily_listings
SELECT reading.station_id, observation_ts, temperatura, listing.dt AS listed_dt, station_name, longitude, latitude
FROM current_readings AS reading
ASOF LEFT JOIN daily_listings AS listing ON reading.station_id = listing.station_id AND reading.dt >= listing.dt
