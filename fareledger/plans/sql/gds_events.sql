-- Every GDS event with its canonical status. Within a booking, a lower precedence wins.
-- uses: flat_gds_events
SELECT e.* RENAME (record_created_utc AS event_at, status AS raw_status), 'gds_bookings' AS source_feed,
       (SELECT c.canonical_status FROM status_codes c WHERE c.feed = 'gds_bookings' AND c.raw_status = e.status)
           AS canonical_status,
       row_number() OVER (PARTITION BY pnr ORDER BY record_created_utc DESC, status DESC, carrier DESC, pax_count DESC,
           fare_base DESC, fare_tax DESC, fare_currency DESC, flight_no DESC, origin DESC, destination DESC,
           departure_local_raw DESC, leg_count DESC) AS precedence
FROM flat_gds_events e
