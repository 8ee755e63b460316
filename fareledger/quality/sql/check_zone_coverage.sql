-- uses: bookings_local_departure
SELECT source_feed, origin,
       CASE WHEN origin IS NULL THEN 'no_origin' WHEN iata_code IS NULL THEN 'unknown_airport'
            ELSE 'no_zone' END AS reason,
       count(*) AS bookings,
       count(*) FILTER (canonical_status = 'CONFIRMED' AND departure_date_local IS NULL) AS undated_confirmed
FROM bookings_local_departure LEFT JOIN airports ON iata_code = origin
WHERE origin_timezone IS NULL
GROUP BY ALL
