-- uses: check_defaulted_currency
SELECT pnr, carrier, fare_amount, fare_amount_pkr, p.currency AS paid_currency,
       (fare_amount::DECIMAL(19, 2) * pkr_per_unit)::DECIMAL(37, 8) AS repriced_pkr,
       (repriced_pkr - fare_amount_pkr)::DECIMAL(38, 8) AS understated_pkr
FROM check_defaulted_currency
LEFT JOIN (
    SELECT DISTINCT ON (booking_ref) booking_ref, currency
    FROM payments
    WHERE status = 'CAPTURED' AND currency IS NOT NULL
    ORDER BY event_ts_utc, currency
) p ON p.booking_ref = pnr
LEFT JOIN fx_rates r ON r.rate_date = timezone('UTC', booking_made_at)::DATE AND r.currency = p.currency
