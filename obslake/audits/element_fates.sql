-- What became of each element of each distinct station list.
-- uses: typed_station_elements
SELECT * EXCLUDE (in_newest_list), CASE
    WHEN NOT in_newest_list THEN 'superseded_document'
    WHEN station_id IS NULL THEN 'no_id'
    WHEN 1 = row_number() OVER (
        PARTITION BY in_newest_list, station_id ORDER BY ingested_at DESC, dt DESC, element_pos DESC
    ) THEN 'current'
    ELSE 'superseded_element'
END AS fate
FROM typed_station_elements
