-- The hourly facts with station, compass point and rain flag.
-- uses: hourly_facts, station_dimension
SELECT hourly_facts.*, station_name, longitude, latitude,
    ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][if(id_direcc_vento > 0, id_direcc_vento, NULL)] AS wind_dir_label,
    coalesce(prec_acumulada > 0, false) AS has_precip
FROM hourly_facts LEFT JOIN station_dimension USING (station_id)
