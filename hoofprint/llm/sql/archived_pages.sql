WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS newest
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(sha1(payload), 1 + 10 * (n // 8), 10))::BIGINT >> (35 - 5 * (n % 8))) & 31)
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM newest, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM newest, newest, NULL) AS refers_to
FROM payloads
