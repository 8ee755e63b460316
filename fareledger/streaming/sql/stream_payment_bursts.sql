WITH gaps AS (
    SELECT *, lag(event_ts_utc) OVER (PARTITION BY booking_ref ORDER BY event_ts_utc) AS previous_at,
           event_ts_utc > previous_at + INTERVAL 10 MINUTES AS opens
    FROM payments
    WHERE booking_ref IS NOT NULL AND event_ts_utc IS NOT NULL
)
SELECT booking_ref, min(event_ts_utc) AS first_at, max(event_ts_utc) AS last_at, count(*) AS events,
       count(*) FILTER (status = 'FAILED') AS failures, count(*) FILTER (status = 'CAPTURED') AS captures
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY booking_ref ORDER BY event_ts_utc) AS session FROM gaps)
GROUP BY booking_ref, session
HAVING failures >= 3
