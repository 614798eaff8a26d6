-- Each station's greatest rain totals of every month over spans of 1 to 24 hours.
-- uses: station_hours
WITH wet AS (SELECT station_id, ts_hour, prec_acumulada FROM station_hours WHERE prec_acumulada > 0),
spans AS (
    SELECT station_id, duration_h, last.ts_hour AS last_hour, round(sum(past.prec_acumulada), 3) AS depth
    FROM (SELECT *, unnest([1, 3, 6, 12, 24]) AS duration_h FROM wet) AS last JOIN wet AS past USING (station_id)
    WHERE date_diff('hour', past.ts_hour, last.ts_hour) BETWEEN 0 AND duration_h - 1
    GROUP BY ALL
)
SELECT station_id, date_trunc('month', last_hour)::DATE AS month_start, duration_h, depth AS prec_max, last_hour
FROM spans
QUALIFY 1 = row_number() OVER (PARTITION BY station_id, month_start, duration_h ORDER BY depth DESC, last_hour)
