-- uses: net_bookings_mart
WITH levels AS (
    SELECT CASE grouping(airline_code, departure_month) WHEN 0 THEN 'month' WHEN 1 THEN 'airline'
           ELSE 'total' END AS level,
           airline_code, departure_month, ifnull(sum(net_confirmed_bookings), 0)::BIGINT AS net_confirmed_bookings,
           ifnull(sum(net_pax), 0)::BIGINT AS net_pax, ifnull(sum(net_revenue_pkr), 0) AS net_revenue_pkr
    FROM (SELECT *, date_trunc('month', departure_date_local)::DATE AS departure_month FROM net_bookings_mart)
    GROUP BY ROLLUP (airline_code, departure_month)
)
SELECT l.*, a.airline_name, l.net_revenue_pkr::DOUBLE / nullif(parent.net_revenue_pkr, 0)::DOUBLE AS revenue_share
FROM levels l
LEFT JOIN airlines a ON a.airline_code = l.airline_code
LEFT JOIN levels parent
       ON parent.level = CASE l.level WHEN 'month' THEN 'airline' WHEN 'airline' THEN 'total' END
      AND parent.airline_code IS NOT DISTINCT FROM if(l.level = 'month', l.airline_code, NULL)
