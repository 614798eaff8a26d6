-- The daily listings whose coordinates are doubtful, beside their station's most often listed position.
-- uses: daily_listings
WITH usual AS (
    SELECT station_id, longitude AS usual_longitude, latitude AS usual_latitude
    FROM daily_listings
    WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)
    GROUP BY station_id, longitude, latitude
    QUALIFY 1 = row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, max(dt) DESC)
)
SELECT station_id, dt, CASE
        WHEN longitude IS NULL OR latitude IS NULL THEN 'missing'
        WHEN longitude = usual_latitude AND latitude = usual_longitude AND longitude <> latitude THEN 'swapped'
        WHEN NOT (abs(longitude) <= 180 AND abs(latitude) <= 90) THEN 'off_globe'
        WHEN longitude = 0 AND latitude = 0 THEN 'zero'
        WHEN 2 * 6371 * asin(sqrt(least(1,
            sin(radians(usual_latitude - latitude) / 2) ^ 2
            + cos(radians(latitude)) * cos(radians(usual_latitude)) * sin(radians(usual_longitude - longitude) / 2) ^ 2
        ))) > 1 THEN 'elsewhere'
    END AS problem,
    longitude, latitude, usual_longitude, usual_latitude
FROM daily_listings LEFT JOIN usual USING (station_id)
WHERE problem IS NOT NULL
