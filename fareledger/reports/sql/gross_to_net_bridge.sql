-- uses: bookings_fx_converted
SELECT carrier AS airline_code, date_trunc('month', timezone('UTC', booking_made_at))::DATE AS booking_month,
       count(*) AS gross_bookings,
       count(*) FILTER (canonical_status = 'CANCELLED') AS cancelled_bookings,
       count(*) FILTER (canonical_status = 'PENDING') AS pending_bookings,
       count(*) FILTER (canonical_status = 'CONFIRMED') AS net_bookings,
       gross_bookings - cancelled_bookings - pending_bookings - net_bookings AS unmapped_bookings,
       ifnull(sum(fare_amount_pkr), 0) AS gross_pkr,
       ifnull(sum(fare_amount_pkr) FILTER (canonical_status = 'CANCELLED'), 0) AS cancelled_pkr,
       ifnull(sum(fare_amount_pkr) FILTER (canonical_status = 'PENDING'), 0) AS pending_pkr,
       ifnull(sum(fare_amount_pkr) FILTER (canonical_status = 'CONFIRMED'), 0) AS net_pkr,
       gross_pkr - cancelled_pkr - pending_pkr - net_pkr AS unmapped_pkr
FROM bookings_fx_converted
GROUP BY 1, 2
