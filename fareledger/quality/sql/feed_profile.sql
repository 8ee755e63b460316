-- uses: gds_events, lcc_events, bookings_fx_converted, payment_reconciliation
WITH feeds (source_feed) AS (VALUES ('gds_bookings'), ('lcc_bookings')),
sent AS (
    SELECT source_feed, count(precedence) AS events, count(*) FILTER (precedence = 1) AS bookings,
           count(*) FILTER (precedence = 1 AND in_milliseconds) AS millisecond_bookings,
           count(*) FILTER (precedence = 1 AND currency_was_defaulted) AS defaulted_bookings
    FROM feeds LEFT JOIN (FROM gds_events UNION ALL BY NAME FROM lcc_events) USING (source_feed)
    GROUP BY ALL
), kept AS (
    SELECT source_feed, count(fx_rate_missing) AS survivors,
           count(*) FILTER (canonical_status = 'CONFIRMED') AS confirmed,
           count(*) FILTER (canonical_status = 'CANCELLED') AS cancelled,
           count(*) FILTER (canonical_status = 'PENDING') AS pending,
           count(*) FILTER (fx_rate_missing) AS missing_rate,
           min(booking_made_at) AS first_made_at, max(booking_made_at) AS last_made_at
    FROM feeds LEFT JOIN bookings_fx_converted USING (source_feed)
    GROUP BY ALL
)
SELECT * EXCLUDE (survivors), bookings - survivors AS dropped_copies,
       survivors - confirmed - cancelled - pending AS unmapped,
       (SELECT count(*) FROM payment_reconciliation r
            WHERE r.source_feed = sent.source_feed AND NOT has_any_captured) AS unpaid
FROM sent JOIN kept USING (source_feed)
