-- uses: net_bookings_mart
SELECT subject, key_1, key_2, count(*) AS num_rows
FROM (
    SELECT 'net_bookings_mart' AS subject, airline_code AS key_1, departure_date_local::VARCHAR AS key_2
    FROM net_bookings_mart
    UNION ALL SELECT 'fx_rates', currency, rate_date::VARCHAR FROM fx_rates
    UNION ALL SELECT 'status_codes', feed, raw_status FROM status_codes
    UNION ALL SELECT 'gds_bookings', pnr, epoch_us(record_created_utc)::VARCHAR FROM gds_bookings
    UNION ALL SELECT 'lcc_bookings', booking_reference, created_ts::VARCHAR FROM lcc_bookings
)
GROUP BY ALL
HAVING count(*) > 1
