-- uses: bookings_deduped
SELECT pnr, count(*) AS feed_count
FROM (SELECT DISTINCT pnr, source_feed FROM bookings_deduped)
GROUP BY ALL
HAVING feed_count > 1
