-- Each distinct raw document's copies, entries and current entries.
-- uses: newest_entries
WITH tallies AS (
    SELECT entry.ingested_at, origin.payload_sha256, count(*) AS n_entries, count(*) FILTER (
        (entry.ingested_at, entry.intensidade_vento_km, entry.temperatura, entry.radiacao, entry.id_direcc_vento,
            entry.prec_acumulada, entry.intensidade_vento, entry.humidade, entry.pressao)
        IS NOT DISTINCT FROM
        (newest.ingested_at, newest.intensidade_vento_km, newest.temperatura, newest.radiacao, newest.id_direcc_vento,
            newest.prec_acumulada, newest.intensidade_vento, newest.humidade, newest.pressao)
    ) AS n_current
    FROM typed_members AS entry JOIN newest_entries AS newest USING (station_id, observation_ts)
    WHERE origin.entry_type <> 'NULL'
    GROUP BY ALL
),
documents AS (
    SELECT ingested_at, sha256(payload) AS payload_sha256, count(*) AS n_copies FROM observations_raw GROUP BY ALL
)
SELECT documents.*, coalesce(n_entries, 0) // n_copies AS n_entries, coalesce(n_current, 0) // n_copies AS n_current,
    coalesce(n_current, 0) > 0 AS keep
FROM documents LEFT JOIN tallies USING (ingested_at, payload_sha256)
