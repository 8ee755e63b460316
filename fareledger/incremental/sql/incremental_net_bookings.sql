-- uses: net_bookings_as_of
WITH month_ends AS (
    SELECT (as_of_date - INTERVAL 1 MONTH)::DATE AS batch_month,
           {airline: airline_code, day: departure_date_local} AS slice,
           {bookings: net_confirmed_bookings, pax: net_pax, revenue: net_revenue_pkr} AS measures
    FROM net_bookings_as_of
    WHERE day(as_of_date) = 1
), month_starts AS (
    SELECT (batch_month + INTERVAL 1 MONTH)::DATE AS batch_month, slice, measures AS earlier FROM month_ends
)
SELECT batch_month,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN measures IS NULL THEN 'delete' ELSE 'update' END AS change,
       slice.airline AS airline_code, slice.day AS departure_date_local, measures.bookings AS net_confirmed_bookings,
       measures.pax AS net_pax, measures.revenue AS net_revenue_pkr
FROM month_ends FULL JOIN month_starts USING (batch_month, slice)
WHERE measures IS DISTINCT FROM earlier
  AND batch_month <= (SELECT timezone('UTC', max(received_at)) FROM (FROM gds_events UNION ALL BY NAME FROM lcc_events))
