-- uses: exported_gds_events, exported_lcc_events
WITH gds_bookings AS (FROM exported_gds_events), lcc_bookings AS (FROM exported_lcc_events)
SELECT * FROM (
-- include: net_bookings_mart
)
