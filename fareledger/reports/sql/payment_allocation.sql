-- uses: bookings_fx_converted
SELECT ifnull(['reconciled', 'unpriced', 'cancelled', 'pending', 'unmapped'][standing], 'orphan') AS bucket, currency,
       count(*) AS events,
       ifnull(sum(amount) FILTER (status = 'CAPTURED'), 0)::DECIMAL(28, 2) AS captured,
       ifnull(sum(amount) FILTER (status = 'REFUNDED'), 0)::DECIMAL(28, 2) AS refunded
FROM payments
LEFT JOIN (
    SELECT pnr, min(CASE canonical_status WHEN 'CONFIRMED' THEN if(fare_amount_pkr IS NULL, 2, 1)
                                          WHEN 'CANCELLED' THEN 3 WHEN 'PENDING' THEN 4 ELSE 5 END) AS standing
    FROM bookings_fx_converted
    GROUP BY pnr
) ON pnr = booking_ref
GROUP BY ALL
