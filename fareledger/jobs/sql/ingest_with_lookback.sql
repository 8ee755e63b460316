-- uses: daily_cursors
WITH logged AS (
    SELECT 'gds_bookings' AS source_name, record_created_utc AS event_at, received_at, fare.base AS amount FROM gds_bookings
    UNION ALL SELECT 'lcc_bookings', to_timestamp(created_ts), received_at, amount FROM lcc_bookings
    UNION ALL SELECT 'payments', event_ts_utc, received_at, amount FROM payments
), runs AS (
    SELECT DISTINCT source_name, received_at, run_date, cursor_before,
           max(event_at) OVER (PARTITION BY source_name ORDER BY run_date) AS next_cursor
    FROM daily_cursors
)
SELECT source_name, run_date, timezone('UTC', event_at)::DATE AS created_date, count(*) AS landed_rows,
       count(*) FILTER (event_at <= cursor_before) AS recovered_rows, ifnull(sum(amount), 0) AS control_total, next_cursor
FROM logged JOIN runs USING (source_name, received_at)
WHERE event_at > ifnull(cursor_before - INTERVAL 168 HOURS, '-infinity')
GROUP BY ALL
