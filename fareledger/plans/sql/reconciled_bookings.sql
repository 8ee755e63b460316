-- Each confirmed and priced booking, with all its columns, beside its settlement.
-- uses: bookings_fx_converted, payment_ledger
SELECT b.*, b.pnr AS booking_ref,
       (ifnull(l.net_settled_native, 0)::DECIMAL(19, 2) * r.pkr_per_unit)::DECIMAL(37, 8) AS net_settled_pkr,
       (net_settled_pkr - b.fare_amount_pkr)::DECIMAL(38, 8) AS difference_pkr,
       ifnull(l.captured_amount_native > 0, false) AS has_any_captured
FROM bookings_fx_converted b
LEFT JOIN payment_ledger l ON l.booking_ref = b.pnr
LEFT JOIN fx_rates r
       ON r.rate_date = timezone('UTC', b.booking_made_at)::DATE
            AND r.currency = ifnull(l.payment_currency, b.fare_currency)
WHERE b.canonical_status = 'CONFIRMED' AND b.fare_amount_pkr IS NOT NULL
