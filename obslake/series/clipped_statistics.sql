-- What is left of each station's values after discarding those beyond three sigmas until none is.
-- uses: current_readings
WITH RECURSIVE steps AS (
    SELECT station_id, measure, count(*) AS n_values, list(value) AS kept, count(*) + 1 AS n_before
    FROM current_readings UNPIVOT (value FOR measure IN (temperatura, humidade, pressao))
    GROUP BY ALL
    UNION ALL
    SELECT station_id, measure, n_values, [value FOR value IN kept IF abs(value - mean) <= 3 * sigma], len(kept)
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS sigma FROM steps WHERE len(kept) < n_before)
    WHERE sigma > 0
)
SELECT station_id, measure, n_values, len(kept) AS n_kept, list_avg(kept) AS kept_mean,
    list_stddev_samp(kept) AS kept_stddev, list_min(kept) AS kept_min, list_max(kept) AS kept_max
FROM steps
QUALIFY 1 = row_number() OVER (PARTITION BY station_id, measure ORDER BY len(kept))
