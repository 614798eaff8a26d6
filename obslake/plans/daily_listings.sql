-- The listing loaded last for each station and day.
SELECT * FROM station_log
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id, dt ORDER BY ingested_at DESC, station_name DESC, longitude DESC, latitude DESC
)
