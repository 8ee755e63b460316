-- uses: booking_copies, bookings_deduped
SELECT g.pnr, g.carrier AS gds_carrier, l.carrier AS lcc_carrier,
       (SELECT CASE count(*) WHEN 0 THEN 'neither' WHEN 2 THEN 'both' ELSE left(min(d.source_feed), 3) END
        FROM bookings_deduped d WHERE d.pnr = g.pnr) AS kept,
       g.canonical_status IS NOT DISTINCT FROM l.canonical_status AS same_status,
       (g.flight_no, g.origin, g.destination)
           IS NOT DISTINCT FROM (l.flight_no, l.origin, l.destination) AS same_flight,
       g.pax_count IS NOT DISTINCT FROM l.pax_count AS same_pax,
       (g.fare_amount, g.fare_currency) IS NOT DISTINCT FROM (l.fare_amount, l.fare_currency) AS same_fare
FROM booking_copies g JOIN booking_copies l ON g.pnr = l.pnr
WHERE g.source_feed = 'gds_bookings' AND l.source_feed = 'lcc_bookings'
