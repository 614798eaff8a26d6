-- Each hourly temperature beside the normal of its station, month and hour of day.
-- uses: station_hours
SELECT station_id, ts_hour, temperatura, count(*) OVER peers AS n_peers, avg(temperatura) OVER peers AS normal,
    stddev_samp(temperatura) OVER peers AS spread, CASE
        WHEN spread > 0 AND temperatura - normal > 2.326 * spread THEN 'warm'
        WHEN spread > 0 AND normal - temperatura > 2.326 * spread THEN 'cold'
        ELSE 'none'
    END AS anomaly
FROM station_hours
WHERE temperatura IS NOT NULL
WINDOW peers AS (PARTITION BY station_id, month(ts_hour), hour(ts_hour))
