-- uses: booking_copies, backfilled_copies
SELECT merged.*,
       CASE WHEN stored.source_feed IS NULL THEN 'inserted' WHEN stored IS DISTINCT FROM merged THEN 'updated'
            ELSE 'unchanged' END AS action
FROM backfilled_copies merged
LEFT JOIN booking_copies stored
       ON stored.pnr IS NOT DISTINCT FROM merged.pnr AND stored.source_feed = merged.source_feed
