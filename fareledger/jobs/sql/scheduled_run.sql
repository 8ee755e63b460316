-- uses: new_records
WITH sources AS (
    SELECT source_name, count(event_at) AS landed, ifnull(max(event_at), max(last_processed_at)) AS next_cursor
    FROM (VALUES ('gds_bookings'), ('lcc_bookings'), ('payments'), ('reference_data')) names (source_name)
    LEFT JOIN ingest_cursors USING (source_name)
    LEFT JOIN new_records USING (source_name)
    GROUP BY ALL
), first_run AS (
    FROM sources UNION ALL SELECT 'total', sum(landed)::BIGINT, NULL FROM sources
)
SELECT 1 AS run_no, source_name, landed AS new_records, next_cursor, max(landed) OVER () > 0 AS rebuilt FROM first_run
UNION ALL SELECT 2, source_name, 0, next_cursor, false FROM first_run
