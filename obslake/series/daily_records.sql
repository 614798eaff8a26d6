-- The ten hottest, coldest and wettest stations of each day.
-- uses: station_days, last_listings
WITH contenders AS (
    SELECT dt, 'hottest' AS category, station_id, day_max AS value, -1 AS direction FROM station_days
    UNION ALL SELECT dt, 'coldest', station_id, day_min, 1 FROM station_days
    UNION ALL SELECT dt, 'wettest', station_id, round(day_rain, 3), -1 FROM station_days WHERE round(day_rain, 3) > 0
)
SELECT dt, category,
    (row_number() OVER (PARTITION BY dt, category ORDER BY direction * value, station_id))::INTEGER AS place,
    station_id, station_name, value
FROM contenders LEFT JOIN (SELECT station_id, station_name FROM last_listings) USING (station_id)
WHERE value IS NOT NULL
QUALIFY place <= 10
