-- The booking copies over the landed and the exported events together.
-- uses: exported_gds_events, exported_lcc_events
WITH all_gds AS (FROM gds_bookings UNION ALL BY NAME FROM exported_gds_events),
     all_lcc AS (FROM lcc_bookings UNION ALL BY NAME FROM exported_lcc_events)
SELECT * FROM (
    WITH gds_bookings AS (FROM all_gds), lcc_bookings AS (FROM all_lcc)
    SELECT * FROM (
-- include: booking_copies
    )
)
