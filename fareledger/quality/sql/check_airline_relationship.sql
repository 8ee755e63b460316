-- uses: net_bookings_mart
SELECT * FROM net_bookings_mart ANTI JOIN airlines USING (airline_code) WHERE airline_code IS NOT NULL
