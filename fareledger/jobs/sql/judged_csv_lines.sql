-- The gateway's lines that are neither blank nor a header, each with its fields and the reason, if any, to reject it.
SELECT *,
       try_cast(fields[3] || if(regexp_matches(fields[3], '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ)
            AS event_at_utc,
       try_cast(regexp_extract(fields[4], '^[-+.0-9]+$') AS DECIMAL(18, 2)) AS amount,
       CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){7}') THEN 'malformed'
            WHEN (fields[3] IS NULL) <> (event_at_utc IS NULL)
            OR (fields[4] IS NULL) <> (amount IS NULL) THEN 'bad_value'
       END AS reason
FROM (
    SELECT *, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM feed_lines
    WHERE source_name = 'payments' AND line_no > 1 AND trim(line_text, ' ') <> ''
)
