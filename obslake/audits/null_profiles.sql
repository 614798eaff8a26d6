-- The nulls and missing markers of every column of the typed logs.
WITH profiles AS (
    SELECT 'reading_log' AS table_name, * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR IN ('-99', '-99.0'), false))]
        FROM reading_log
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'station_log', * FROM (UNPIVOT (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR IN ('-99', '-99.0'), false))]
        FROM station_log
    ) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS n_rows, value[1] - value[2] AS n_null,
    if(name IN ('station_id', 'station_name'), 0, value[3]) AS n_sentinel, n_null = 0 AS passed
FROM profiles
