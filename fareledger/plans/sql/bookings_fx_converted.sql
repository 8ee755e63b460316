-- uses: bookings_local_departure
SELECT b.*, r.pkr_per_unit, (b.fare_amount::DECIMAL(19, 2) * r.pkr_per_unit)::DECIMAL(37, 8) AS fare_amount_pkr,
       r.currency IS NULL AS fx_rate_missing
FROM bookings_local_departure b
LEFT JOIN fx_rates r ON r.rate_date = timezone('UTC', b.booking_made_at)::DATE AND r.currency = b.fare_currency
