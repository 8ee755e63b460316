SELECT * EXCLUDE (received_at) REPLACE (to_timestamp(created_ts) AS created_ts)
       RENAME (departure_utc AS departure_utc_raw)
FROM lcc_bookings
