-- uses: bookings_fx_converted
SELECT CASE WHEN pnr IS NULL THEN 'null_reference'
            WHEN copies > 1 THEN 'double_counted'
            WHEN airline_code IS NULL THEN 'unknown_airline'
            WHEN departure_date_local IS NULL THEN 'no_departure_date'
            WHEN fx_rate_missing THEN 'no_rate'
            WHEN fare_amount IS NULL THEN 'no_fare'
            WHEN pax_count IS NULL THEN 'no_pax'
            ELSE 'published' END AS disposition,
       count(*) AS bookings, ifnull(sum(pax_count), 0)::BIGINT AS pax, ifnull(sum(fare_amount_pkr), 0) AS revenue_pkr
FROM (SELECT *, count(*) OVER (PARTITION BY pnr) AS copies FROM bookings_fx_converted)
LEFT JOIN airlines ON airline_code = carrier
WHERE canonical_status = 'CONFIRMED'
GROUP BY ALL
