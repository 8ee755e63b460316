-- uses: net_bookings_mart
SELECT ifnull(sum(net_confirmed_bookings), 0)::BIGINT AS total_bookings, ifnull(sum(net_pax), 0)::BIGINT AS total_pax,
       ifnull(sum(net_revenue_pkr), 0) AS total_revenue_pkr
FROM net_bookings_mart
