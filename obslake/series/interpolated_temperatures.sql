-- The known hourly temperatures, and those on the line across gaps of up to six hours.
-- uses: station_hours
WITH known AS (
    SELECT station_id, ts_hour, temperatura, lead(temperatura) OVER series AS next_value,
        date_diff('hour', ts_hour, lead(ts_hour) OVER series) AS span
    FROM station_hours
    WHERE temperatura IS NOT NULL
    WINDOW series AS (PARTITION BY station_id ORDER BY ts_hour)
)
SELECT station_id, ts_hour, temperatura, false AS is_filled FROM known
UNION ALL
SELECT station_id, ts_hour + to_hours(step), (temperatura * (span - step) + next_value * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM known WHERE span <= 7)
