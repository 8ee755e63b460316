-- uses: flat_gds_events
SELECT * EXCLUDE (received_at) FROM flat_gds_events
