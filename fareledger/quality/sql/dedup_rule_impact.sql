-- uses: booking_copies, bookings_deduped
SELECT policy, carrier AS airline_code, count(*) AS net_confirmed_bookings, sum(pax_count)::BIGINT AS net_pax,
       sum(fare_amount::DECIMAL(19, 2) * pkr_per_unit)::DECIMAL(38, 8) AS net_revenue_pkr
FROM (
    SELECT 'home_feed' AS policy, * FROM bookings_deduped
    UNION ALL SELECT 'keep_both', * FROM booking_copies
    UNION ALL SELECT 'prefer_gds', * FROM booking_copies QUALIFY source_feed = min(source_feed) OVER (PARTITION BY pnr)
)
LEFT JOIN fx_rates ON rate_date = timezone('UTC', booking_made_at)::DATE AND currency = fare_currency
WHERE canonical_status = 'CONFIRMED'
GROUP BY ALL
