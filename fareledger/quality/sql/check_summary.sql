-- uses: check_not_null, check_unique_keys, check_composite_keys, check_airline_relationship
-- uses: check_cross_feed_double_count, check_fx_complete, check_defaulted_currency, check_settlement_tolerance
WITH miscounted AS (
    SELECT list(b.canonical_status) AS statuses
    FROM net_bookings_mart m
    JOIN bookings_fx_converted b ON b.carrier = m.airline_code AND b.departure_date_local = m.departure_date_local
    GROUP BY m.airline_code, m.departure_date_local, m.net_confirmed_bookings
    HAVING count(*) FILTER (b.canonical_status = 'CONFIRMED') <> m.net_confirmed_bookings
), counts AS (
    SELECT 'not_null:' || subject AS check_name, null_rows AS failures FROM check_not_null
    UNION ALL
    SELECT 'unique:' || subject, count(key_value)
    FROM (VALUES ('payments.payment_id'), ('airports.iata_code'), ('airlines.airline_code')) subjects (subject)
    LEFT JOIN check_unique_keys USING (subject)
    GROUP BY subject
    UNION ALL SELECT 'composite_unique', count(*) FROM check_composite_keys WHERE subject = 'net_bookings_mart'
    UNION ALL SELECT 'cancelled_leak', count(*) FROM miscounted WHERE list_contains(statuses, 'CANCELLED')
    UNION ALL SELECT 'pending_leak', count(*) FROM miscounted WHERE list_contains(statuses, 'PENDING')
    UNION ALL SELECT 'airline_relationship', count(*) FROM check_airline_relationship
    UNION ALL SELECT 'cross_feed_double_count', count(*) FROM check_cross_feed_double_count
    UNION ALL SELECT 'fx_complete', count(*) FROM check_fx_complete
    UNION ALL SELECT 'defaulted_currency', count(*) FROM check_defaulted_currency
    UNION ALL SELECT 'settlement_tolerance', count(*) FROM check_settlement_tolerance
)
SELECT check_name, if(check_name IN ('defaulted_currency', 'settlement_tolerance'), 'warn', 'error') AS severity,
       failures, if(failures = 0, 'PASS', upper(severity)) AS result
FROM counts
