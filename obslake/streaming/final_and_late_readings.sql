-- The last on-time version of each reading, and every delivery that came more than 24 hours late.
SELECT 'final' AS route, * FROM reading_log
WHERE ingested_at <= observation_ts + INTERVAL 24 HOUR
QUALIFY 1 = row_number() OVER (PARTITION BY station_id, observation_ts ORDER BY ingested_at DESC)
UNION ALL
SELECT 'late', * FROM reading_log WHERE ingested_at > observation_ts + INTERVAL 24 HOUR
