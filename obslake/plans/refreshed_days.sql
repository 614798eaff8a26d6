-- The daily summaries, marked where a delivery from 22 March 2024 on touches them.
-- uses: daily_readings
SELECT *, EXISTS (
    FROM reading_log AS log
    WHERE log.station_id = day.station_id AND observation_ts::DATE = dt AND ingested_at >= '2024-03-22'
) AS refreshed
FROM daily_readings AS day
