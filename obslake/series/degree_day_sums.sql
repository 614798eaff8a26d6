-- Each station's monthly heating, cooling and growing degree days.
-- uses: station_hours
WITH full_days AS (
    SELECT station_id, dt, avg(temperatura) AS mean
    FROM station_hours
    WHERE temperatura BETWEEN -60 AND 60
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT station_id, date_trunc('month', dt)::DATE AS month_start, count(*) AS n_days,
    sum(greatest(18 - mean, 0)) AS heating, sum(greatest(mean - 18, 0)) AS cooling,
    sum(greatest(mean - 10, 0)) AS growing
FROM full_days
GROUP BY ALL
