-- The sets of rainy station-hours that touch, found by spreading the earliest member's name.
-- uses: station_hours, station_distances
WITH RECURSIVE wet AS (
    SELECT station_id, ts_hour, prec_acumulada, row_number() OVER (ORDER BY ts_hour, station_id) AS node
    FROM station_hours JOIN station_positions USING (station_id)
    WHERE prec_acumulada > 0
),
touching AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM wet AS a
    JOIN station_distances USING (station_id)
    JOIN wet AS b ON b.station_id = neighbour_id AND b.ts_hour = a.ts_hour
    WHERE distance_km <= 30
    UNION ALL
    SELECT a.node, b.node
    FROM wet AS a JOIN wet AS b USING (station_id)
    WHERE abs(date_diff('hour', a.ts_hour, b.ts_hour)) = 1
),
reached AS (
    SELECT node AS origin, node FROM wet WHERE node NOT IN (SELECT node FROM touching WHERE other < node)
    UNION
    SELECT origin, other FROM reached JOIN touching USING (node)
)
SELECT min(ts_hour) AS first_hour, arg_min(station_id, node) AS first_station_id, max(ts_hour) AS last_hour,
    count(*) AS n_station_hours, count(DISTINCT station_id) AS n_stations,
    sum(prec_acumulada) AS prec_sum, max(prec_acumulada) AS prec_max
FROM wet JOIN (SELECT node, min(origin) AS system FROM reached GROUP BY node) USING (node)
GROUP BY system
