-- uses: reconciled_bookings, check_settlement_tolerance
SELECT carrier AS airline_code,
       (row_number() OVER (PARTITION BY carrier ORDER BY abs(difference_pkr) DESC, booking_ref, source_feed))::INTEGER
           AS variance_rank,
       booking_ref, source_feed, fare_amount_pkr, net_settled_pkr, difference_pkr
FROM reconciled_bookings SEMI JOIN check_settlement_tolerance USING (booking_ref, source_feed)
QUALIFY variance_rank <= 20
