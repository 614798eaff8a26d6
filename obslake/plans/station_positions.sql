-- Each station's last listed position that lies on the globe.
SELECT station_id, longitude, latitude
FROM station_log
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id ORDER BY dt DESC, ingested_at DESC, longitude DESC, latitude DESC
)
