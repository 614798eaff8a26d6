-- Each station's newest element among the days' newest lists.
-- uses: typed_station_elements
SELECT station_id, station_name, longitude, latitude, dt, ingested_at
FROM typed_station_elements
WHERE in_newest_list AND station_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY station_id ORDER BY ingested_at DESC, dt DESC, element_pos DESC)
