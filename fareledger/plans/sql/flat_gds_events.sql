-- Every GDS event in the flat shape, with its time of arrival.
SELECT pnr, record_created_utc, status, carrier, pax_count,
       fare.base AS fare_base, fare.tax AS fare_tax, fare.currency AS fare_currency, channel,
       ifnull(flight_no, list_min([{n: s.seq, v: s.flight_no} FOR s IN numbered IF s.flight_no IS NOT NULL]).v)
            AS flight_no,
       ifnull(origin, list_min([{n: s.seq, v: s.origin} FOR s IN numbered IF s.origin IS NOT NULL]).v) AS origin,
       ifnull(destination,
              list_min([{n: s.seq, v: s.destination} FOR s IN numbered IF s.destination IS NOT NULL]).v) AS destination,
       ifnull(departure_local,
              list_min([{n: s.seq, v: s.departure_local} FOR s IN numbered IF s.departure_local IS NOT NULL]).v)
           AS departure_local_raw,
       greatest(len(segments), 1)::BIGINT AS leg_count, received_at
FROM (SELECT *, [s FOR s IN segments IF s.seq IS NOT NULL] AS numbered FROM gds_bookings)
