-- uses: booking_copies, event_index
SELECT b.*, (SELECT count(*) FROM event_index e
             WHERE e.source_name = b.source_feed AND e.booking_ref IS NOT DISTINCT FROM b.pnr) AS event_count
FROM booking_copies b
