SELECT booking_ref, count(*) AS payment_events, max(currency) AS payment_currency,
       ifnull(sum(amount) FILTER (status = 'CAPTURED'), 0)::DECIMAL(18, 2) AS captured_amount_native,
       ifnull(sum(amount) FILTER (status = 'REFUNDED'), 0)::DECIMAL(18, 2) AS refunded_amount_native,
       (captured_amount_native - refunded_amount_native)::DECIMAL(18, 2) AS net_settled_native
FROM payments
GROUP BY booking_ref
