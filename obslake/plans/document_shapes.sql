-- The JSON type of every distinct text that is strict JSON with no key twice in any object.
WITH RECURSIVE texts AS (
    SELECT payload FROM observations_raw
    UNION SELECT payload FROM stations_raw
    UNION SELECT body FROM feed_responses
),
-- DuckDB's parser also accepts NaN, infinities and trailing commas; look for those outside the strings.
parsed AS (
    SELECT payload, CASE WHEN json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) THEN payload END AS document
    FROM texts
),
containers AS (
    SELECT hash(payload) AS text_id, document::JSON AS node FROM parsed
    UNION ALL
    SELECT * FROM (
        SELECT text_id, unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child FROM containers
    )
    WHERE json_type(child) IN ('OBJECT', 'ARRAY')
),
repeating AS (SELECT text_id FROM containers WHERE list_unique(json_keys(node)) < len(json_keys(node)))
SELECT payload, document, json_type(document) AS shape
FROM parsed
WHERE document IS NOT NULL AND hash(payload) NOT IN (SELECT text_id FROM repeating)
