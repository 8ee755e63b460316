-- uses: lcc_events
SELECT pnr, min(event_at) OVER (PARTITION BY pnr) AS booking_made_at, event_at AS latest_event_at, canonical_status,
       carrier, pax_count, fare_amount, fare_currency, currency_was_defaulted, flight, origin, destination,
       departure_utc_normalized, source_feed
FROM lcc_events
QUALIFY precedence = 1
