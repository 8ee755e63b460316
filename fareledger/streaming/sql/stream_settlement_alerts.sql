-- uses: check_settlement_tolerance
SELECT booking_ref, source_feed, fare_amount_pkr, net_settled_pkr, difference_pkr FROM check_settlement_tolerance
