SELECT timezone('UTC', event_ts_utc)::DATE AS created_date, *
FROM payments
WHERE created_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-31'
