-- Stations that only the facts or only the dimension know.
-- uses: hourly_facts, station_dimension
SELECT station_id, 'unlisted' AS problem, count(*) AS n_observations, min(ts_hour) AS first_ts, max(ts_hour) AS last_ts,
    NULL::VARCHAR AS station_name
FROM hourly_facts ANTI JOIN station_dimension USING (station_id)
GROUP BY station_id
UNION ALL
SELECT station_id, 'silent', 0, NULL, NULL, station_name
FROM station_dimension ANTI JOIN hourly_facts USING (station_id)
