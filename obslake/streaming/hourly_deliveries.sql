-- The deliveries of every ingest hour, with those that are late or dated in the future.
SELECT date_trunc('hour', ingested_at)::TIMESTAMP AS ingest_hour, count(*) AS n_rows,
    count(*) FILTER (ingested_at > observation_ts + INTERVAL 24 HOUR) AS n_late,
    count(*) FILTER (ingested_at < observation_ts) AS n_future
FROM reading_log
GROUP BY ALL
