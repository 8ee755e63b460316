-- uses: bookings_deduped
SELECT pnr, source_feed, currency, carrier, latest_event_at AS cancelled_at,
       ifnull(sum(amount) FILTER (status = 'CAPTURED'), 0)::DECIMAL(18, 2) AS captured,
       ifnull(sum(amount) FILTER (status = 'REFUNDED'), 0)::DECIMAL(18, 2) AS refunded,
       (captured - refunded)::DECIMAL(18, 2) AS outstanding,
       ((SELECT timezone('UTC', max(received_at))::DATE FROM payments)
        - timezone('UTC', latest_event_at)::DATE)::INTEGER AS days_open
FROM bookings_deduped JOIN payments ON booking_ref = pnr
WHERE canonical_status = 'CANCELLED'
GROUP BY 1, 2, 3, 4, 5
HAVING outstanding > 0
