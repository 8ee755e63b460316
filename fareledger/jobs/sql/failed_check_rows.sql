-- A right mart repeats no slice and leaks no status, so those three checks have no rows.
-- uses: check_unique_keys, check_airline_relationship, check_cross_feed_double_count, check_fx_complete
-- uses: check_defaulted_currency, check_settlement_tolerance
WITH events AS (
    SELECT unnest([if(payment_id IS NULL, 'not_null:payments.payment_id', NULL),
                   if(booking_ref IS NULL, 'not_null:payments.booking_ref', NULL)]) AS check_name,
           payment_id AS record_id, booking_ref, event_ts_utc AS event_at, amount::DECIMAL(38, 8) AS amount
    FROM payments
    UNION ALL BY NAME
    SELECT 'not_null:gds_bookings.pnr' AS check_name, carrier AS airline_code, record_created_utc AS event_at,
           fare.base AS amount
    FROM gds_bookings WHERE pnr IS NULL
    UNION ALL BY NAME
    SELECT 'not_null:lcc_bookings.booking_reference' AS check_name, airline_code, to_timestamp(created_ts) AS event_at,
           amount
    FROM lcc_bookings WHERE booking_reference IS NULL
), slices AS (
    SELECT 'not_null:net_bookings_mart.' || unnest([
               if(airline_code IS NULL, 'airline_code', NULL), if(departure_date_local IS NULL, 'departure_date_local', NULL),
               if(net_pax IS NULL, 'net_pax', NULL), if(net_revenue_pkr IS NULL, 'net_revenue_pkr', NULL)]) AS check_name, *
    FROM net_bookings_mart
    UNION ALL BY NAME SELECT 'airline_relationship' AS check_name, * FROM check_airline_relationship
), bookings AS (
    SELECT 'fx_complete' AS check_name, * FROM check_fx_complete
    UNION ALL BY NAME SELECT 'defaulted_currency' AS check_name, * FROM check_defaulted_currency
)
SELECT *, if(check_name IN ('defaulted_currency', 'settlement_tolerance'), 'warn', 'error') AS severity
FROM (
    FROM events
    UNION ALL BY NAME SELECT 'unique:' || subject AS check_name, key_value AS record_id FROM check_unique_keys
    UNION ALL BY NAME SELECT check_name, airline_code, departure_date_local, net_revenue_pkr AS amount FROM slices
    UNION ALL BY NAME SELECT 'cross_feed_double_count' AS check_name, pnr AS booking_ref FROM check_cross_feed_double_count
    UNION ALL BY NAME
    SELECT check_name, pnr AS booking_ref, source_feed, booking_made_at AS event_at, fare_amount AS amount FROM bookings
    UNION ALL BY NAME
    SELECT 'settlement_tolerance' AS check_name, booking_ref, source_feed, difference_pkr AS amount
    FROM check_settlement_tolerance
)
WHERE check_name IS NOT NULL
