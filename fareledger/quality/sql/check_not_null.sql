-- uses: net_bookings_mart
SELECT 'payments.payment_id' AS subject, count(*) AS total_rows, count(*) - count(payment_id) AS null_rows FROM payments
UNION ALL SELECT 'payments.booking_ref', count(*), count(*) - count(booking_ref) FROM payments
UNION ALL SELECT 'gds_bookings.pnr', count(*), count(*) - count(pnr) FROM gds_bookings
UNION ALL SELECT 'lcc_bookings.booking_reference', count(*), count(*) - count(booking_reference) FROM lcc_bookings
UNION ALL SELECT 'airports.iata_code', count(*), count(*) - count(iata_code) FROM airports
UNION ALL SELECT 'airlines.airline_code', count(*), count(*) - count(airline_code) FROM airlines
UNION ALL
SELECT 'net_bookings_mart.' || unnest(['airline_code', 'departure_date_local', 'net_confirmed_bookings', 'net_pax',
                                       'net_revenue_pkr']),
       count(*),
       count(*) - unnest([count(airline_code), count(departure_date_local), count(net_confirmed_bookings),
                          count(net_pax), count(net_revenue_pkr)])
FROM net_bookings_mart
