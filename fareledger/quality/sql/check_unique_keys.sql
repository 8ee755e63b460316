SELECT subject, key_value, count(*) AS num_rows
FROM (
    SELECT 'payments.payment_id' AS subject, payment_id AS key_value FROM payments
    UNION ALL SELECT 'airports.iata_code', iata_code FROM airports
    UNION ALL SELECT 'airlines.airline_code', airline_code FROM airlines
)
GROUP BY ALL
HAVING count(key_value) > 1
