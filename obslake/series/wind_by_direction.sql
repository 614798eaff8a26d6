-- Each station's wind per compass point.
-- uses: current_readings
SELECT station_id, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][id_direcc_vento] AS wind_dir_label,
    count(*) AS n_readings, count(*) / sum(count(*)) OVER station AS share,
    avg(intensidade_vento) AS wind_avg, max(intensidade_vento) AS wind_max,
    count(*) = max(count(*)) OVER station AS is_prevailing
FROM current_readings
WHERE id_direcc_vento BETWEEN 1 AND 9
GROUP BY station_id, wind_dir_label
WINDOW station AS (PARTITION BY station_id)
