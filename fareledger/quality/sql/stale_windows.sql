WITH timed AS (
    SELECT method, status, timezone('UTC', event_ts_utc)::DATE AS window_date FROM payments
    WHERE event_ts_utc IS NOT NULL
), calendar AS (
    SELECT method,
           unnest((SELECT generate_series(min(window_date), max(window_date), INTERVAL 1 DAY) FROM timed))::DATE
                AS window_date
    FROM (SELECT DISTINCT method FROM timed WHERE method IS NOT NULL)
), breaches AS (
    SELECT c.method, c.window_date, count(t.method) AS events,
           c.window_date - (row_number() OVER (PARTITION BY c.method ORDER BY c.window_date))::INTEGER AS streak
    FROM calendar c LEFT JOIN timed t ON t.method = c.method AND t.window_date = c.window_date
    GROUP BY c.method, c.window_date
    HAVING count(*) FILTER (t.status = 'CAPTURED') = 0
)
SELECT method, window_date, events, row_number() OVER (PARTITION BY method, streak ORDER BY window_date) AS stale_days
FROM breaches
