-- uses: stage_payments, bookings_deduped
SELECT c.*, lag(payment_id) OVER charge AS previous_payment_id, lag(event_at_utc) OVER charge AS previous_at,
       EXISTS (FROM bookings_deduped b
               WHERE b.pnr = c.booking_ref AND b.fare_amount = c.amount AND b.fare_currency = c.currency) AS equals_fare
FROM (
    SELECT DISTINCT payment_id, booking_ref, currency, amount, event_at_utc
    FROM stage_payments
    WHERE payment_status = 'CAPTURED' AND amount > 0
) c
WHERE COLUMNS(*) IS NOT NULL
WINDOW charge AS (PARTITION BY booking_ref, currency, amount ORDER BY event_at_utc, payment_id)
QUALIFY previous_at IS NOT NULL
