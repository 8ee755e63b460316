-- The bookings rebuilt from scratch at every Monday and every first of a month, from the events received before then.
-- uses: gds_events, lcc_events, event_index
WITH cutoffs AS (
    SELECT as_of_date
    FROM (SELECT unnest(generate_series(min(received_on), max(received_on) + 31, INTERVAL 1 DAY))::DATE AS as_of_date
          FROM (SELECT timezone('UTC', received_at)::DATE AS received_on FROM event_index))
    WHERE isodow(as_of_date) = 1 OR day(as_of_date) = 1
), copies AS (
    SELECT *, timezone('UTC', min(event_at) OVER booking)::DATE AS made_on
    FROM (SELECT *, fare_base + fare_tax AS fare_amount FROM gds_events UNION ALL BY NAME FROM lcc_events)
    JOIN cutoffs ON timezone('UTC', received_at) < as_of_date
    WINDOW booking AS (PARTITION BY as_of_date, pnr, source_feed)
    QUALIFY precedence = min(precedence) OVER booking
)
SELECT c.*, ifnull(departure_local_raw, timezone(z.timezone, departure_utc_normalized))::DATE AS departure_date_local,
       fare_amount::DECIMAL(19, 2) * r.pkr_per_unit AS fare_amount_pkr
FROM copies c
LEFT JOIN airlines a ON a.airline_code = c.carrier
LEFT JOIN airports z ON z.iata_code = c.origin
LEFT JOIN fx_rates r ON r.rate_date = c.made_on AND r.currency = c.fare_currency
QUALIFY NOT (count(*) OVER (PARTITION BY as_of_date, pnr) > 1 AND ifnull(a.feed <> c.source_feed, false))
