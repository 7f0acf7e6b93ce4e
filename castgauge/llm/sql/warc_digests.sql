SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
    original AS refers_to
FROM (
    SELECT *, if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS original
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest
        FROM pages))
