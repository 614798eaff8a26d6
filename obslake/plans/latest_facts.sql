-- The enriched fact of each station's latest observation time.
-- uses: enriched_facts
SELECT *, 1 AS rn FROM enriched_facts QUALIFY ts_hour = max(ts_hour) OVER (PARTITION BY station_id)
