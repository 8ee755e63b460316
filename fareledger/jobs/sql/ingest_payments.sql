SELECT timezone('UTC', event_ts_utc)::DATE AS created_date, count(*) AS new_records,
       count(DISTINCT payment_id) AS payment_ids, ifnull(sum(amount), 0)::DECIMAL(28, 2) AS control_total,
       max(max(event_ts_utc)) OVER () AS next_cursor
FROM payments
WHERE event_ts_utc > ifnull((SELECT last_processed_at FROM ingest_cursors WHERE source_name = 'payments'), '-infinity')
GROUP BY 1
