-- uses: bookings_fx_converted
SELECT pnr, source_feed, carrier, departure_date_local, booking_made_at, fare_amount, fare_amount_pkr
FROM bookings_fx_converted
WHERE canonical_status = 'CONFIRMED' AND currency_was_defaulted
