-- uses: reconciled_bookings
SELECT booking_ref, source_feed, canonical_status, currency_was_defaulted, fare_amount_pkr, net_settled_pkr,
       difference_pkr, has_any_captured
FROM reconciled_bookings
