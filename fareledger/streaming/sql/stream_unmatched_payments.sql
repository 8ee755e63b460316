-- uses: stage_payments, event_index
SELECT p.* EXCLUDE (payment_status)
FROM stage_payments p
ANTI JOIN (FROM event_index WHERE source_name <> 'payments') e
       ON e.booking_ref = p.booking_ref
      AND epoch_us(e.event_at) BETWEEN epoch_us(p.event_at_utc) - 86400000000 AND epoch_us(p.event_at_utc) + 86400000000
WHERE payment_status = 'CAPTURED' AND event_at_utc IS NOT NULL
