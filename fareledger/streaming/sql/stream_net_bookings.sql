-- uses: net_bookings_mart
SELECT * FROM net_bookings_mart
