-- Each station's last listing, by listed day and then by load.
SELECT * FROM station_log
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id ORDER BY dt DESC, ingested_at DESC, station_name DESC, longitude DESC, latitude DESC
)
