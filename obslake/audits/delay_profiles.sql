-- Percentiles of each station's arrival delays.
WITH readings AS (
    SELECT station_id, floor((epoch_us(min(ingested_at)) - epoch_us(observation_ts)) / 1e6)::BIGINT AS delay,
        (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) // 1000000 AS resend
    FROM reading_log
    GROUP BY station_id, observation_ts
)
SELECT station_id, count(*) AS n_readings,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS delay_p50_s,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS delay_p95_s,
    max(delay) AS delay_max_s, max(resend) AS resend_max_s
FROM readings
GROUP BY station_id
