-- Every low-cost event, repaired, with its canonical status. Within a booking, a lower precedence wins.
SELECT booking_reference AS pnr, 'lcc_bookings' AS source_feed, to_timestamp(created_ts) AS event_at,
       state AS raw_status,
       (SELECT c.canonical_status FROM status_codes c WHERE c.feed = 'lcc_bookings' AND c.raw_status = e.state)
           AS canonical_status,
       airline_code AS carrier, flight, string_split(route, '-')[1] AS origin,
       string_split(route || '-', '-')[2] AS destination,
       departure_utc > 100000000000 AS in_milliseconds,
       to_timestamp(departure_utc // if(in_milliseconds, 1000, 1)) AS departure_utc_normalized,
       passengers AS pax_count, amount AS fare_amount, currency IS NULL AS currency_was_defaulted,
       if(currency_was_defaulted, 'PKR', currency) AS fare_currency, received_at,
       row_number() OVER (PARTITION BY booking_reference ORDER BY created_ts DESC, state DESC, airline_code DESC,
           flight DESC, route DESC, departure_utc DESC, passengers DESC, amount DESC, currency DESC) AS precedence
FROM lcc_bookings e
