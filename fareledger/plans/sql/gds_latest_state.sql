-- uses: gds_events
SELECT pnr, min(event_at) OVER (PARTITION BY pnr) AS booking_made_at, event_at AS latest_event_at, canonical_status,
       carrier, pax_count, fare_base, fare_tax, fare_currency, flight_no, origin, destination, departure_local_raw,
       leg_count, source_feed
FROM gds_events
QUALIFY precedence = 1
