SELECT * EXCLUDE (received_at) RENAME (event_ts_utc AS event_at_utc, status AS payment_status)
FROM payments
