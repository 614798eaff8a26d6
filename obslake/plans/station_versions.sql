-- The stretches of days in which a station kept its name and coordinates.
-- uses: daily_listings
WITH changes AS (
    SELECT * FROM daily_listings
    QUALIFY struct_pack(station_name, longitude, latitude)
        IS DISTINCT FROM lag(struct_pack(station_name, longitude, latitude)) OVER (PARTITION BY station_id ORDER BY dt)
)
SELECT station_id, dt AS valid_from_dt, lead(dt) OVER (PARTITION BY station_id ORDER BY dt) AS valid_to_dt,
    station_name, longitude, latitude, valid_to_dt IS NULL AS is_current
FROM changes
