SELECT window_start, method, count(*) AS events, count(*) FILTER (status = 'CAPTURED') AS captures,
       count(*) FILTER (status = 'FAILED') AS failures, failures / nullif(captures + failures, 0) AS failure_rate,
       ifnull(sum(amount::DECIMAL(19, 2) * pkr_per_unit) FILTER (status = 'CAPTURED'), 0) AS captured_pkr
FROM (
    SELECT *, to_timestamp((floor(epoch(event_ts_utc) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM payments
    WHERE event_ts_utc IS NOT NULL
) p
LEFT JOIN fx_rates r ON r.currency = p.currency AND r.rate_date = timezone('UTC', event_ts_utc)::DATE
GROUP BY 1, 2
