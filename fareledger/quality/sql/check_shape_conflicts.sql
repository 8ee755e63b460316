SELECT pnr, record_created_utc, if(is_flat, 'both', 'neither') AS shape,
       len([differs FOR differs IN [
           flight_no <> list_min([{n: s.seq, v: s.flight_no} FOR s IN numbered IF s.flight_no IS NOT NULL]).v,
           origin <> list_min([{n: s.seq, v: s.origin} FOR s IN numbered IF s.origin IS NOT NULL]).v,
           destination <> list_min([{n: s.seq, v: s.destination} FOR s IN numbered IF s.destination IS NOT NULL]).v,
           departure_local
               <> list_min([{n: s.seq, v: s.departure_local} FOR s IN numbered IF s.departure_local IS NOT NULL]).v
       ] IF differs])::INTEGER AS differing_fields
FROM (
    SELECT *, [s FOR s IN segments IF s.seq IS NOT NULL] AS numbered,
           coalesce(flight_no, origin, destination, departure_local::VARCHAR) IS NOT NULL AS is_flat
    FROM gds_bookings
)
WHERE is_flat = (ifnull(len(segments), 0) > 0)
