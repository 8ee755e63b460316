-- uses: bookings_fx_converted
SELECT b.carrier AS airline_code, b.departure_date_local, count(*)::BIGINT AS net_confirmed_bookings,
       sum(b.pax_count)::BIGINT AS net_pax, sum(b.fare_amount_pkr)::DECIMAL(38, 8) AS net_revenue_pkr
FROM bookings_fx_converted b
WHERE b.canonical_status = 'CONFIRMED'
GROUP BY ALL
