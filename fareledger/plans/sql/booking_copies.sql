-- uses: gds_latest_state, lcc_latest_state
SELECT * EXCLUDE (fare_base, fare_tax), (fare_base + fare_tax)::DECIMAL(18, 2) AS fare_amount,
       false AS currency_was_defaulted
FROM gds_latest_state
UNION ALL BY NAME
SELECT * RENAME (flight AS flight_no), 1::BIGINT AS leg_count
FROM lcc_latest_state
