-- The accepted GDS lines, shaped like the landed log.
-- uses: judged_json_lines
SELECT unnest(from_json(object, '{"pnr": "VARCHAR", "status": "VARCHAR", "carrier": "VARCHAR", "pax_count": "BIGINT",
           "channel": "VARCHAR", "flight_no": "VARCHAR", "origin": "VARCHAR", "destination": "VARCHAR",
           "departure_local": "TIMESTAMP", "segments": [{"seq": "BIGINT", "flight_no": "VARCHAR", "origin": "VARCHAR",
           "destination": "VARCHAR", "departure_local": "TIMESTAMP"}]}')),
       regexp_replace(object ->> 'record_created_utc', '(T[0-9:.]+)$', '\1Z')::TIMESTAMPTZ AS record_created_utc,
       {base: (object ->> '$.fare.base')::DECIMAL(18, 2), tax: (object ->> '$.fare.tax')::DECIMAL(18, 2),
        currency: object ->> '$.fare.currency'} AS fare,
       NULL::TIMESTAMPTZ AS received_at
FROM judged_json_lines
WHERE source_name = 'gds_bookings' AND reason IS NULL
