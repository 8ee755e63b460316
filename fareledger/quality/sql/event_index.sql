-- The columns that the three event logs have in common.
SELECT 'gds_bookings' AS source_name, pnr AS booking_ref, record_created_utc AS event_at, received_at FROM gds_bookings
UNION ALL SELECT 'lcc_bookings', booking_reference, to_timestamp(created_ts), received_at FROM lcc_bookings
UNION ALL SELECT 'payments', booking_ref, event_ts_utc, received_at FROM payments
