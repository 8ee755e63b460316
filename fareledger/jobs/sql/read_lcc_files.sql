-- uses: exported_lcc_events
WITH lcc_bookings AS (FROM exported_lcc_events)
SELECT * FROM (
-- include: stage_lcc_bookings
)
