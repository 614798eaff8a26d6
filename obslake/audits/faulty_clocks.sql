-- The readings that first arrived before they were taken, or more than a year after.
WITH readings AS (
    SELECT station_id, min(ingested_at)::DATE AS ingest_dt,
        floor((epoch_us(observation_ts) - epoch_us(min(ingested_at))) / 1e6)::BIGINT AS offset_s
    FROM reading_log
    GROUP BY station_id, observation_ts
)
SELECT station_id, ingest_dt, if(offset_s > 0, 'ahead', 'reset') AS fault, count(*) AS n_readings,
    min(offset_s) AS offset_min_s, max(offset_s) AS offset_max_s
FROM readings
WHERE offset_s NOT BETWEEN -365 * 86400 AND 0
GROUP BY ALL
