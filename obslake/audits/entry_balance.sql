-- What became of the station keys that were sent for each observation date.
-- uses: newest_entries
WITH sent AS (
    SELECT observation_ts::DATE AS dt, count(*) AS n_sent, count(*) FILTER (entry_type = 'NULL') AS n_null,
        count(*) FILTER (entry_type <> 'NULL' AND station_id IS NULL) AS n_bad_key
    FROM station_members
    GROUP BY ALL
)
SELECT sent.*, n_sent - n_null - n_bad_key - coalesce(n, 0) AS n_superseded, coalesce(n, 0) AS n_curated
FROM sent LEFT JOIN (SELECT dt, count(*) AS n FROM newest_entries GROUP BY dt) USING (dt)
