-- Of pages with equal payloads of at least 100 bytes, the first is a response and the rest revisit it.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes < 100 THEN page_id
                   ELSE min(page_id) OVER (PARTITION BY payload_digest) END AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
