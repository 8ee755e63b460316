-- uses: bookings_deduped
SELECT *, ifnull(departure_local_raw, timezone(origin_timezone, departure_utc_normalized))::DATE AS departure_date_local
FROM (SELECT *, (SELECT a.timezone FROM airports a WHERE a.iata_code = b.origin) AS origin_timezone
      FROM bookings_deduped b)
