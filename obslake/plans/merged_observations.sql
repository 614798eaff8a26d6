-- The typed history after merging in the raw documents, with the action taken on each row.
-- uses: newest_readings, newest_entries
WITH taken AS (
    SELECT source.*, if(target.station_id IS NULL, 'inserted', 'updated') AS action
    FROM newest_entries AS source LEFT JOIN newest_readings AS target USING (station_id, observation_ts)
    WHERE target.station_id IS NULL OR source.ingested_at > target.ingested_at
)
SELECT * FROM taken
UNION ALL
SELECT *, 'kept' FROM newest_readings ANTI JOIN taken USING (station_id, observation_ts)
