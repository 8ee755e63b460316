WITH ranked AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
         row_number() OVER copies = 1 AS is_response, first_value(page_id) OVER copies AS response_id
  FROM pages WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(1, 160, 5),
         lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INT + 1]), '') AS payload_digest,
       if(is_response, 'response', 'revisit') AS record_type, if(is_response, NULL, response_id) AS refers_to
FROM ranked
