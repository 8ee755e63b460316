-- uses: booking_copies
SELECT *
FROM booking_copies b
WHERE NOT (
    EXISTS (FROM booking_copies rival WHERE rival.pnr IS NOT DISTINCT FROM b.pnr AND rival.source_feed <> b.source_feed)
    AND EXISTS (FROM airlines a WHERE a.airline_code = b.carrier AND a.feed <> b.source_feed)
)
