-- uses: bookings_as_of, payment_reconciliation
WITH settled AS (
    SELECT b.as_of_date, b.pnr, b.source_feed, b.currency_was_defaulted, b.fare_amount_pkr, b.made_on,
           ifnull(max(p.currency), any_value(b.fare_currency)) AS paid_in,
           ifnull(sum(p.amount) FILTER (p.status = 'CAPTURED'), 0) AS captured,
           ifnull(sum(p.amount) FILTER (p.status = 'REFUNDED'), 0) AS refunded
    FROM bookings_as_of b
    LEFT JOIN payments p ON p.booking_ref = b.pnr AND timezone('UTC', p.received_at) < b.as_of_date
    WHERE day(b.as_of_date) = 1 AND b.canonical_status = 'CONFIRMED' AND b.fare_amount_pkr IS NOT NULL
    GROUP BY ALL
), month_ends AS (
    SELECT (as_of_date - INTERVAL 1 MONTH)::DATE AS batch_month, pnr, source_feed,
           (currency_was_defaulted, fare_amount_pkr, (captured - refunded) * pkr_per_unit, captured > 0) AS content
    FROM settled LEFT JOIN fx_rates ON rate_date = made_on AND currency = paid_in
), changes AS (
    FROM month_ends
    WINDOW booking AS (PARTITION BY pnr, source_feed ORDER BY batch_month)
    QUALIFY lag(content) OVER booking IS DISTINCT FROM content
         OR lag(batch_month) OVER booking < batch_month - INTERVAL 1 MONTH
)
SELECT r.*, (SELECT max(batch_month) FROM changes c
             WHERE c.pnr IS NOT DISTINCT FROM r.booking_ref AND c.source_feed = r.source_feed) AS last_changed_month
FROM payment_reconciliation r
