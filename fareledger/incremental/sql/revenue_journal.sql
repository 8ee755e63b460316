-- The bookings are rebuilt from scratch after every step, and each rebuild is compared with the one before.
-- uses: gds_events, lcc_events, lookup_rows
WITH versions AS (
    SELECT *, date_trunc('month', timezone('UTC', changed_at))::DATE AS month,
           CASE lookup_name WHEN 'airlines' THEN [airline_code] WHEN 'airports' THEN [iata_code]
                WHEN 'fx_rates' THEN [rate_date::VARCHAR, currency] ELSE [feed, raw_status] END AS key
    FROM (FROM lookup_rows
          UNION ALL BY NAME
          FROM reference_changes WHERE changed_at > ifnull(
              (SELECT last_processed_at FROM ingest_cursors WHERE source_name = 'reference_data'), '-infinity'))
), arrivals AS (
    SELECT *, date_trunc('month', timezone('UTC', received_at))::DATE AS month
    FROM (SELECT *, fare_base + fare_tax AS fare_amount FROM gds_events UNION ALL BY NAME FROM lcc_events)
), steps AS (
    SELECT *, row_number() OVER (ORDER BY batch_month, cause) AS step
    FROM (SELECT month AS batch_month, unnest(['events', 'lookups']) AS cause
          FROM (SELECT month FROM arrivals UNION SELECT month FROM versions) WHERE month IS NOT NULL)
), lookups AS (
    FROM steps JOIN versions ON month IS NULL OR month < batch_month OR month = batch_month AND cause = 'lookups'
    QUALIFY row_number() OVER (PARTITION BY step, lookup_name, key ORDER BY changed_at DESC, change_id DESC) = 1
), copies AS (
    SELECT *, timezone('UTC', min(event_at) OVER booking)::DATE AS made_on
    FROM steps JOIN arrivals ON month <= batch_month
    WINDOW booking AS (PARTITION BY step, pnr, source_feed)
    QUALIFY precedence = min(precedence) OVER booking
), contributions AS (
    SELECT c.step, pnr, source_feed, carrier AS airline_code, pax_count,
           ifnull(departure_local_raw, timezone(z.timezone, departure_utc_normalized))::DATE AS departure_date_local,
           fare_amount::DECIMAL(19, 2) * r.pkr_per_unit AS fare_pkr
    FROM copies c
    LEFT JOIN lookups a ON a.step = c.step AND a.lookup_name = 'airlines' AND a.airline_code = c.carrier
    LEFT JOIN lookups z ON z.step = c.step AND z.lookup_name = 'airports' AND z.iata_code = c.origin
    LEFT JOIN lookups r ON r.step = c.step AND r.lookup_name = 'fx_rates' AND r.rate_date = c.made_on
                           AND r.currency = c.fare_currency
    LEFT JOIN lookups s ON s.step = c.step AND s.lookup_name = 'status_codes' AND s.feed = c.source_feed
                           AND s.raw_status = c.raw_status
    QUALIFY s.canonical_status = 'CONFIRMED'
            AND NOT (count(*) OVER (PARTITION BY c.step, pnr) > 1 AND ifnull(a.feed <> c.source_feed, false))
), earlier AS (
    SELECT * REPLACE (step + 1 AS step) FROM contributions
)
SELECT batch_month, cause, pnr, source_feed, if(sign > 0, 'posting', 'reversal') AS entry, airline_code,
       departure_date_local, sign::BIGINT AS bookings, sign * pax_count AS pax, if(sign > 0, fare_pkr, -fare_pkr) AS revenue_pkr
FROM (SELECT *, 1 AS sign FROM (FROM contributions EXCEPT FROM earlier)
      UNION ALL SELECT *, -1 FROM (FROM earlier EXCEPT FROM contributions))
JOIN steps USING (step)
