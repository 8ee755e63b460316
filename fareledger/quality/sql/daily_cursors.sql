-- Every logged row with the first run at 02:00 UTC that can see it, and the cursor that this run starts from.
-- uses: event_index
SELECT *, max(event_at) OVER (PARTITION BY source_name ORDER BY run_date
                              RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS cursor_before
FROM (
    SELECT *, timezone('UTC', received_at) AS arrival,
           arrival::DATE + if(arrival::TIME > TIME '02:00', 1, 0) AS run_date
    FROM event_index
)
