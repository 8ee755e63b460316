-- uses: gds_events, lcc_events
SELECT source_feed, raw_status, count(*) AS events, count(*) FILTER (precedence = 1) AS bookings,
       count(*) FILTER (precedence = 1 AND was_confirmed) AS once_confirmed
FROM (
    SELECT *, bool_or(canonical_status = 'CONFIRMED') OVER (PARTITION BY source_feed, pnr) AS was_confirmed
    FROM (FROM gds_events UNION ALL BY NAME FROM lcc_events)
)
WHERE canonical_status IS NULL
GROUP BY ALL
