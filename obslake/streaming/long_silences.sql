-- Every contact with a station that more than three silent hours follow.
WITH contacts AS (
    SELECT station_id, ingested_at AS last_heard,
        lead(ingested_at) OVER (PARTITION BY station_id ORDER BY ingested_at) AS resumed_at,
        epoch_us(coalesce(resumed_at, max(ingested_at) OVER ())) - epoch_us(ingested_at) AS microseconds
    FROM (SELECT DISTINCT station_id, ingested_at FROM reading_log)
)
SELECT station_id, last_heard, resumed_at, microseconds // 1000000 AS silent_seconds
FROM contacts
WHERE microseconds > 3 * 3600 * 1e6
