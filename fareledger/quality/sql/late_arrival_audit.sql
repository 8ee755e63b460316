-- uses: daily_cursors
SELECT source_name, run_date, cursor_before, count(*) AS arrived_rows, count(*) - count(event_at) AS untimed_rows,
       count(*) FILTER (event_at <= cursor_before) AS missed_rows,
       min(event_at) FILTER (event_at <= cursor_before) AS oldest_missed_at
FROM daily_cursors
GROUP BY ALL
