-- uses: reconciled_bookings
SELECT b.booking_ref, b.source_feed, b.net_settled_pkr,
       if(count(booked.currency) = count(*), sum(p.signed * booked.pkr_per_unit), NULL) AS at_booking_rate_pkr,
       if(count(paid.currency) = count(*), sum(p.signed * paid.pkr_per_unit), NULL) AS at_payment_rate_pkr,
       b.net_settled_pkr - at_booking_rate_pkr AS currency_error_pkr,
       at_payment_rate_pkr - at_booking_rate_pkr AS fx_gain_pkr
FROM reconciled_bookings b
JOIN (
    SELECT *, (CASE status WHEN 'CAPTURED' THEN amount WHEN 'REFUNDED' THEN -amount END)::DECIMAL(19, 2) AS signed
    FROM payments
) p ON p.booking_ref = b.booking_ref AND p.signed IS NOT NULL
LEFT JOIN fx_rates booked
       ON booked.currency = p.currency AND booked.rate_date = timezone('UTC', b.booking_made_at)::DATE
LEFT JOIN fx_rates paid ON paid.currency = p.currency AND paid.rate_date = timezone('UTC', p.event_ts_utc)::DATE
GROUP BY 1, 2, 3
