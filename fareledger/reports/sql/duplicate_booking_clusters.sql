-- uses: booking_copies
WITH RECURSIVE steps AS (
    SELECT pnr, lag(pnr) OVER trip AS earlier
    FROM (SELECT pnr, carrier, flight_no, origin, pax_count, fare_amount, fare_currency, booking_made_at
          FROM booking_copies)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW trip AS (PARTITION BY carrier, flight_no, origin, pax_count, fare_amount, fare_currency
         ORDER BY booking_made_at, pnr)
    QUALIFY earlier <> pnr AND booking_made_at <= lag(booking_made_at) OVER trip + INTERVAL 15 MINUTES
), links AS (
    SELECT pnr, earlier AS other FROM steps UNION SELECT earlier, pnr FROM steps
), reached AS (
    SELECT pnr, pnr AS label FROM links
    UNION
    SELECT l.other, r.label FROM reached r JOIN links l ON l.pnr = r.pnr WHERE r.label < l.other
)
SELECT pnr, min(label) AS cluster_ref, count(*) OVER (PARTITION BY min(label)) AS cluster_size
FROM reached
GROUP BY pnr
