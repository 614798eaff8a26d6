-- The raw observation log after ingesting all landed responses.
-- uses: routed_responses
SELECT fetch_id, ingested_at, dt, strftime(ingested_at, '%H') AS hour, body AS payload, n_chars
FROM routed_responses JOIN feed_responses USING (fetch_id)
WHERE destination = 'observations'
