-- The newest entry of each station and time.
-- uses: typed_entries
SELECT * FROM typed_entries
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id, observation_ts
    ORDER BY ingested_at DESC, intensidade_vento_km DESC, temperatura DESC, radiacao DESC, id_direcc_vento DESC,
        prec_acumulada DESC, intensidade_vento DESC, humidade DESC, pressao DESC
)
