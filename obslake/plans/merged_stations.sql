-- The last listings after merging in the raw station lists, with the action taken on each row.
-- uses: last_listings, newest_stations
WITH taken AS (
    SELECT source.*, if(target.station_id IS NULL, 'inserted', 'updated') AS action
    FROM newest_stations AS source LEFT JOIN last_listings AS target USING (station_id)
    WHERE target.station_id IS NULL OR (source.dt, source.ingested_at) > (target.dt, target.ingested_at)
)
SELECT * RENAME (dt AS valid_from_dt)
FROM (SELECT * FROM taken UNION ALL SELECT *, 'kept' FROM last_listings ANTI JOIN taken USING (station_id))
