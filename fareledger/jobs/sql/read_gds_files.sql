-- uses: exported_gds_events
WITH gds_bookings AS (FROM exported_gds_events)
SELECT * FROM (
-- include: stage_gds_bookings
)
