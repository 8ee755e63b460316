-- uses: event_index
SELECT source_name, timezone('UTC', event_at)::DATE AS created_date, count(*) AS landed_rows,
       count(DISTINCT booking_ref) AS bookings, max(received_at) AS last_received_at
FROM event_index
GROUP BY ALL
