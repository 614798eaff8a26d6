-- Each station's least-squares daily wave, by regressing out the sine first and then the cosine.
-- uses: station_hours
WITH waves AS (
    SELECT station_id, temperatura AS y, cos(hour(ts_hour) * pi() / 12) AS c, sin(hour(ts_hour) * pi() / 12) AS s
    FROM station_hours
    WHERE temperatura IS NOT NULL
    QUALIFY count(DISTINCT hour(ts_hour)) OVER (PARTITION BY station_id) >= 12
),
apart AS (SELECT *, c - s * regr_slope(c, s) OVER (PARTITION BY station_id) AS c_alone FROM waves),
halfway AS (SELECT *, regr_slope(y, c_alone) OVER (PARTITION BY station_id) AS cos_coef FROM apart),
fitted AS (
    SELECT *, regr_slope(y - cos_coef * c, s) OVER station AS sin_coef,
        regr_intercept(y - cos_coef * c, s) OVER station AS level
    FROM halfway
    WINDOW station AS (PARTITION BY station_id)
)
SELECT station_id, count(*) AS n_hours, level, cos_coef, sin_coef, sqrt(cos_coef ^ 2 + sin_coef ^ 2) AS amplitude,
    sqrt(avg((y - level - cos_coef * c - sin_coef * s) ^ 2)) AS rmse
FROM fitted
GROUP BY station_id, level, cos_coef, sin_coef
