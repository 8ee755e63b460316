-- uses: net_bookings_as_of, event_index
SELECT as_of_date, airline_code, sum(net_confirmed_bookings)::BIGINT AS net_confirmed_bookings,
       ifnull(sum(net_pax), 0)::BIGINT AS net_pax, ifnull(sum(net_revenue_pkr), 0) AS net_revenue_pkr
FROM net_bookings_as_of
WHERE isodow(as_of_date) = 1
  AND as_of_date <= (SELECT timezone('UTC', max(received_at))::DATE + 7 FROM event_index
       WHERE source_name <> 'payments')
GROUP BY ALL
