SELECT timezone('UTC', to_timestamp(created_ts))::DATE AS created_date, count(*) AS new_records,
       count(DISTINCT booking_reference) AS bookings, ifnull(sum(amount), 0)::DECIMAL(28, 2) AS control_total,
       to_timestamp(max(max(created_ts)) OVER ()) AS next_cursor
FROM lcc_bookings
WHERE to_timestamp(created_ts)
      > ifnull((SELECT last_processed_at FROM ingest_cursors WHERE source_name = 'lcc_bookings'), '-infinity')
GROUP BY 1
