-- What reading an archive of the pages must give back. Each Base32 digit is five bits of the SHA-1.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda digit: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(sha1(payload), 1 + digit // 8 * 10, 10))::BIGINT >> (35 - digit % 8 * 5)) & 31)]), '')
        AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
