-- The mart as it stood at every Monday and every first of a month.
-- uses: bookings_as_of
SELECT as_of_date, carrier AS airline_code, departure_date_local, count(*) AS net_confirmed_bookings,
       sum(pax_count)::BIGINT AS net_pax, sum(fare_amount_pkr)::DECIMAL(38, 8) AS net_revenue_pkr
FROM bookings_as_of
WHERE canonical_status = 'CONFIRMED'
GROUP BY ALL
