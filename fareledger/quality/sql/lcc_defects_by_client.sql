SELECT src, date_trunc('week', make_timestamp(created_ts * 1000000))::DATE AS week_start, count(*) AS events,
       count(*) FILTER (departure_utc > 100000000000) AS millisecond_events,
       count(*) - count(currency) AS null_currency_events,
       count(*) - count(*) FILTER (regexp_full_match(route, '[A-Z]{3}-[A-Z]{3}')) AS bad_route_events
FROM lcc_bookings
GROUP BY ALL
