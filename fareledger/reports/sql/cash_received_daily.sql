SELECT d.*, ((captured - refunded)::DECIMAL(19, 2) * pkr_per_unit)::DECIMAL(37, 8) AS net_cash_pkr,
       ifnull(sum(net_cash_pkr) OVER (PARTITION BY d.currency ORDER BY payment_date), 0) AS running_cash_pkr
FROM (
    SELECT timezone('UTC', event_ts_utc)::DATE AS payment_date, currency,
           ifnull(sum(amount) FILTER (status = 'CAPTURED'), 0)::DECIMAL(18, 2) AS captured,
           ifnull(sum(amount) FILTER (status = 'REFUNDED'), 0)::DECIMAL(18, 2) AS refunded
    FROM payments
    WHERE status IN ('CAPTURED', 'REFUNDED') AND event_ts_utc IS NOT NULL
    GROUP BY ALL
) d
LEFT JOIN fx_rates r ON r.rate_date = d.payment_date AND r.currency = d.currency
