-- uses: daily_cursors
SELECT DISTINCT source_name, lookback_days, count(*) OVER by_need AS recovered_rows,
       cume_dist() OVER by_need AS recovered_share
FROM (SELECT *, (epoch_us(cursor_before) - epoch_us(event_at)) // 86400000000 + 1 AS lookback_days FROM daily_cursors)
WHERE event_at <= cursor_before
WINDOW by_need AS (PARTITION BY source_name ORDER BY lookback_days)
