-- uses: gds_events, lcc_events
WITH moments AS (
    SELECT DISTINCT ON (pnr, source_feed, event_at)
           *, {status: canonical_status, pax: pax_count, fare: fare_amount, currency: fare_currency} AS state
    FROM (SELECT *, (fare_base + fare_tax)::DECIMAL(18, 2) AS fare_amount FROM gds_events
          UNION ALL BY NAME FROM lcc_events)
    WHERE pnr IS NOT NULL AND event_at IS NOT NULL
    ORDER BY precedence
), changes AS (
    FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY pnr, source_feed ORDER BY event_at)
)
SELECT pnr, source_feed, row_number() OVER booking AS version_no, event_at AS valid_from,
       lead(event_at) OVER booking AS valid_to, canonical_status, lag(canonical_status) OVER booking AS previous_status,
       pax_count, fare_amount, fare_currency
FROM changes
WINDOW booking AS (PARTITION BY pnr, source_feed ORDER BY event_at)
