-- uses: net_bookings_mart, synced_net_bookings
SELECT ifnull(o.airline_code, n.airline_code) AS airline_code,
       ifnull(o.departure_date_local, n.departure_date_local) AS departure_date_local,
       o.net_confirmed_bookings AS old_bookings, n.net_confirmed_bookings AS new_bookings, o.net_pax AS old_pax,
       n.net_pax AS new_pax, o.net_revenue_pkr AS old_revenue_pkr, n.net_revenue_pkr AS new_revenue_pkr,
       CASE WHEN old_bookings IS NULL THEN 'insert' WHEN new_bookings IS NULL THEN 'delete' ELSE 'update' END AS change
FROM net_bookings_mart o
FULL JOIN synced_net_bookings n
       ON o.airline_code IS NOT DISTINCT FROM n.airline_code
      AND o.departure_date_local IS NOT DISTINCT FROM n.departure_date_local
WHERE (old_bookings, old_pax, old_revenue_pkr) IS DISTINCT FROM (new_bookings, new_pax, new_revenue_pkr)
