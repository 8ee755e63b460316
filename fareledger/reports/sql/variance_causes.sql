-- uses: payment_reconciliation
SELECT source_feed,
       CASE WHEN currency_was_defaulted THEN 'defaulted_currency'
            WHEN net_settled_pkr = fare_amount_pkr + fare_amount_pkr THEN 'double_capture'
            ELSE 'other' END AS cause,
       count(*) AS bookings, sum(difference_pkr) AS net_difference_pkr,
       sum(abs(difference_pkr)) AS absolute_difference_pkr
FROM payment_reconciliation
WHERE has_any_captured AND difference_pkr NOT BETWEEN -1 AND 1
GROUP BY ALL
