WITH legs AS (
    SELECT event_no, pnr, record_created_utc,
           unnest(if(len(segments) > 0, segments,
                     [{seq: NULL::BIGINT, flight_no: flight_no, origin: origin, destination: destination,
                       departure_local: departure_local}]), recursive := true)
    FROM (SELECT *, row_number() OVER () AS event_no FROM gds_bookings)
)
SELECT pnr, record_created_utc, row_number() OVER journey AS leg_no, count(*) OVER journey AS leg_count,
       flight_no, origin, destination, departure_local, last_value(destination) OVER journey AS journey_destination
FROM legs
WINDOW journey AS (PARTITION BY event_no ORDER BY seq, departure_local, flight_no, origin, destination
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
