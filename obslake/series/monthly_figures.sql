-- The station-days rolled up by station and month, by month, and overall.
-- uses: station_days
WITH levels AS (
    SELECT 'station_month' AS level, date_trunc('month', dt)::DATE AS month_start, * FROM station_days
    UNION ALL SELECT 'month', date_trunc('month', dt)::DATE, * REPLACE (NULL AS station_id) FROM station_days
    UNION ALL SELECT 'all', NULL, * REPLACE (NULL AS station_id) FROM station_days
)
SELECT level, month_start, station_id, count(*) AS n_days, avg(day_mean) AS temp_avg, min(day_min) AS temp_min,
    max(day_max) AS temp_max, sum(day_rain) AS prec_sum, count(*) FILTER (day_min < 0) AS frost_days,
    count(*) FILTER (is_wet) AS wet_days
FROM levels
GROUP BY ALL
