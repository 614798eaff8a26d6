-- What an archive holds for each page: the first page of a payload is a response, and the others revisit it.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits)::INTEGER + 1]
            FOR bits IN regexp_extract_all(unhex(sha1(payload))::BIT::VARCHAR, '.{5}')
        ],
        ''
    ) AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
