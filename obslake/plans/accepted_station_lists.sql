-- The raw station log after ingesting all landed responses.
-- uses: routed_responses
SELECT fetch_id, ingested_at, dt, body AS payload,
    json_array_length(try_cast(body AS JSON))::BIGINT AS n_stations, n_chars
FROM routed_responses JOIN feed_responses USING (fetch_id)
WHERE destination = 'stations'
