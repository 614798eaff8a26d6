-- Every landed response with its destination and, if refused, the reason.
-- uses: document_shapes
WITH judged AS (
    SELECT fetch_id, feed, fetched_at, body, CASE
        WHEN feed NOT IN ('observations', 'stations') THEN 'unknown_feed'
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN shape IS NULL THEN 'unreadable'
        WHEN shape <> if(feed = 'stations', 'ARRAY', 'OBJECT') THEN 'wrong_shape'
    END AS reason
    FROM feed_responses LEFT JOIN document_shapes ON body = payload
)
SELECT fetch_id, if(reason IS NULL, feed, 'quarantine') AS destination, reason,
    fetched_at AS ingested_at, fetched_at::DATE AS dt, length(body) AS n_chars
FROM judged
