-- How far a rebuild gets when entries under invalid station keys are kept without a station.
-- uses: model_sizes
WITH stationless AS (
    SELECT count(DISTINCT observation_ts) AS n FROM station_members WHERE station_id IS NULL AND entry_type <> 'NULL'
),
judged AS (
    SELECT model, n, row_count + if(model IN ('stg_observations', 'fact_observation_hourly'), n, 0) AS written, CASE
        WHEN n = 0 OR model NOT LIKE 'fact%' THEN 'passed'
        WHEN model = 'fact_observation_hourly' THEN 'failed'
        ELSE 'skipped'
    END AS status
    FROM (SELECT *, (SELECT n FROM stationless) AS n FROM model_sizes)
)
SELECT model, status, if(status = 'skipped', NULL, written) AS row_count,
    CASE status WHEN 'passed' THEN 0 WHEN 'failed' THEN n END AS failing_rows
FROM judged
