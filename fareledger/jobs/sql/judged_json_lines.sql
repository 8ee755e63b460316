-- The booking feeds' lines that aren't blank, each with its JSON object and the reason, if any, to reject it.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{%' THEN line_text END::JSON AS object
    FROM feed_lines
    WHERE source_name <> 'payments' AND trim(line_text, ' ') <> ''
), declared (source_name, paths, kind) AS (
    VALUES ('gds_bookings',
         'pnr|status|carrier|channel|fare\.currency|(segments\[\d+\]\.)?(flight_no|origin|destination)', 'text'),
           ('gds_bookings', 'pax_count|segments\[\d+\]\.seq', 'integer'),
           ('gds_bookings', 'fare\.(base|tax)', 'money'),
           ('gds_bookings', 'record_created_utc|(segments\[\d+\]\.)?departure_local', 'time'),
           ('gds_bookings', 'fare|segments\[\d+\]', 'OBJECT'),
           ('gds_bookings', 'segments', 'ARRAY'),
           ('lcc_bookings', 'booking_reference|state|airline_code|flight|route|src|currency', 'text'),
           ('lcc_bookings', 'created_ts|departure_utc|passengers', 'integer'),
           ('lcc_bookings', 'amount', 'money')
), misfits AS (
    SELECT o.line_id
    FROM objects o, json_tree(o.object) node
    JOIN declared d ON d.source_name = o.source_name AND regexp_full_match(node.fullkey[3:], d.paths)
    WHERE node.type <> 'NULL' AND NOT CASE d.kind
        WHEN 'text' THEN node.type = 'VARCHAR'
        WHEN 'integer' THEN node.type LIKE '%BIGINT' AND try_cast(node.value ->> '$' AS BIGINT) IS NOT NULL
        WHEN 'money' THEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                          AND try_cast(node.value ->> '$' AS DECIMAL(18, 2)) IS NOT NULL
        WHEN 'time' THEN regexp_matches(node.value ->> '$', '^\d{4}-\d\d-\d\d')
                         AND try_cast(node.value ->> '$' AS TIMESTAMP) IS NOT NULL
        ELSE node.type = d.kind END
)
SELECT *, CASE WHEN object IS NULL THEN 'malformed' WHEN line_id IN (FROM misfits) THEN 'bad_value' END AS reason
FROM objects
