-- The accepted low-cost lines, shaped like the landed log.
-- uses: judged_json_lines
SELECT unnest(from_json(object, '{"booking_reference": "VARCHAR", "created_ts": "BIGINT", "state": "VARCHAR",
           "airline_code": "VARCHAR", "flight": "VARCHAR", "route": "VARCHAR", "departure_utc": "BIGINT",
           "passengers": "BIGINT", "src": "VARCHAR", "currency": "VARCHAR"}')),
       (object ->> 'amount')::DECIMAL(18, 2) AS amount, NULL::TIMESTAMPTZ AS received_at
FROM judged_json_lines
WHERE source_name = 'lcc_bookings' AND reason IS NULL
