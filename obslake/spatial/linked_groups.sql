-- The stations that each station reaches in steps of at most 10 km.
-- uses: station_distances
WITH RECURSIVE reached AS (
    SELECT station_id AS origin, station_id FROM station_positions
    UNION
    SELECT origin, neighbour_id FROM reached JOIN station_distances USING (station_id) WHERE distance_km <= 10
)
SELECT origin AS station_id, min(reached.station_id) AS group_id, count(*) AS group_size FROM reached GROUP BY origin
