-- The mean of each station's hourly wind vectors on every date.
-- uses: station_hours
WITH means AS (
    SELECT station_id, dt, count(*) AS n_hours, avg(intensidade_vento) AS speed,
        round(avg(intensidade_vento * sin((id_direcc_vento - 1) * pi() / 4)), 12) AS east,
        round(avg(intensidade_vento * cos((id_direcc_vento - 1) * pi() / 4)), 12) AS north
    FROM station_hours
    WHERE intensidade_vento > 0 AND intensidade_vento <= 75 AND id_direcc_vento BETWEEN 1 AND 9
    GROUP BY ALL
)
SELECT station_id, dt, n_hours, sqrt(east * east + north * north) AS vector_speed,
    CASE WHEN vector_speed > 0 THEN (degrees(atan2(east, north)) + 360) % 360 END AS bearing,
    vector_speed / speed AS steadiness
FROM means
