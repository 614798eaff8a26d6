-- The hourly facts summarised per date and station.
-- uses: hourly_facts
SELECT dt, station_id, count(*) AS hours_present,
    avg(temperatura) AS temp_avg, min(temperatura) AS temp_min, max(temperatura) AS temp_max,
    sum(prec_acumulada) AS prec_sum, avg(intensidade_vento) AS wind_avg, avg(humidade) AS hum_avg,
    avg(pressao) AS pressure_avg, sum(radiacao) AS radiation_sum
FROM hourly_facts
GROUP BY ALL
