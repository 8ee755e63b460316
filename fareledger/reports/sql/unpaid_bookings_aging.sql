-- uses: reconciled_bookings
SELECT carrier AS airline_code,
       CASE WHEN days_old > 90 THEN '91+' WHEN days_old > 30 THEN '31-90' WHEN days_old > 7 THEN '8-30'
            ELSE '0-7' END AS age_band,
       departure_date_local < report_date AS departed, count(*) AS bookings, sum(fare_amount_pkr) AS unpaid_pkr
FROM (
    SELECT *, report_date - timezone('UTC', booking_made_at)::DATE AS days_old
    FROM (SELECT *, (SELECT timezone('UTC', max(received_at))::DATE FROM payments) AS report_date
          FROM reconciled_bookings)
)
WHERE NOT has_any_captured
GROUP BY ALL
