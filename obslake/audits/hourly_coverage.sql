-- Every hour of the raw log's life, with its documents and the stations observed in it.
-- uses: station_members
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('hour', min(ingested_at)), max(ingested_at), INTERVAL 1 HOUR))
        AS hour_start
    FROM observations_raw
),
fetched AS (
    SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS n
    FROM observations_raw JOIN document_shapes USING (payload) WHERE shape = 'OBJECT' GROUP BY ALL
),
observed AS (
    SELECT date_trunc('hour', observation_ts) AS hour_start, count(DISTINCT station_id) AS n
    FROM station_members WHERE entry_type <> 'NULL' GROUP BY ALL
)
SELECT hour_start, coalesce(fetched.n, 0) AS n_documents, coalesce(observed.n, 0) AS n_stations,
    CASE WHEN fetched.n > 0 THEN 'fetched' WHEN observed.n > 0 THEN 'recovered' ELSE 'lost' END AS status
FROM calendar LEFT JOIN fetched USING (hour_start) LEFT JOIN observed USING (hour_start)
