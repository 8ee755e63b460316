WITH texts AS (
  SELECT row_number() OVER () AS row_no, *,
         regexp_extract_all(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT true AS is_document, doc_id, text FROM documents
        UNION ALL BY NAME SELECT false AS is_document, item_id::VARCHAR AS item, text FROM benchmark)
), ahead AS (
  SELECT row_no, is_document, item, n_words, place,
         list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
  FROM (SELECT row_no, is_document, item, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), windows AS (
  SELECT item, phrase FROM ahead WHERE NOT is_document AND len(phrase) = least(n_words, 13)
), candidates AS (
  SELECT row_no, place, phrase[:width] AS phrase
  FROM ahead JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(phrase) WHERE is_document
), hits AS (
  SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM (SELECT row_no, item, unnest(range(place, place + len(phrase))) AS word FROM candidates JOIN windows USING (phrase))
  GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no) WHERE is_document
