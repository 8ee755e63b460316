-- uses: stage_gds_bookings, stage_lcc_bookings, stage_payments, orphaned_payments, check_summary
SELECT *, layer = 'mart' AND verdict <> 'ERROR' AS published
FROM (
    SELECT *, (SELECT arg_max(result, list_position(['PASS', 'WARN', 'ERROR'], result)) FROM check_summary) AS verdict
    FROM (
        SELECT 'stage_gds_bookings' AS model, 'staging' AS layer, count(*) AS row_count FROM stage_gds_bookings
        UNION ALL SELECT 'stage_lcc_bookings', 'staging', count(*) FROM stage_lcc_bookings
        UNION ALL SELECT 'stage_payments', 'staging', count(*) FROM stage_payments
        UNION ALL SELECT 'airlines', 'staging', count(*) FROM airlines
        UNION ALL SELECT 'airports', 'staging', count(*) FROM airports
        UNION ALL SELECT 'fx_rates', 'staging', count(*) FROM fx_rates
        UNION ALL SELECT 'status_codes', 'staging', count(*) FROM status_codes
        UNION ALL SELECT 'gds_latest_state', 'intermediate', count(*) FROM gds_latest_state
        UNION ALL SELECT 'lcc_latest_state', 'intermediate', count(*) FROM lcc_latest_state
        UNION ALL SELECT 'bookings_deduped', 'intermediate', count(*) FROM bookings_deduped
        UNION ALL SELECT 'bookings_local_departure', 'intermediate', count(*) FROM bookings_local_departure
        UNION ALL SELECT 'bookings_fx_converted', 'intermediate', count(*) FROM bookings_fx_converted
        UNION ALL SELECT 'orphaned_payments', 'intermediate', count(*) FROM orphaned_payments
        UNION ALL SELECT 'net_bookings_mart', 'mart', count(*) FROM net_bookings_mart
        UNION ALL SELECT 'payment_reconciliation', 'mart', count(*) FROM payment_reconciliation
    )
)
