SELECT timezone('UTC', record_created_utc)::DATE AS created_date, count(*) AS new_records,
       count(DISTINCT pnr) AS bookings,
       ifnull(sum(len(segments)), 0)::BIGINT AS segment_count,
       ifnull(sum(fare.base), 0)::DECIMAL(28, 2) AS control_total,
       max(max(record_created_utc)) OVER () AS next_cursor
FROM gds_bookings
WHERE record_created_utc
      > ifnull((SELECT last_processed_at FROM ingest_cursors WHERE source_name = 'gds_bookings'), '-infinity')
GROUP BY 1
