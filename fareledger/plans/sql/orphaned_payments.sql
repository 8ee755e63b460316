-- uses: stage_payments, bookings_deduped
SELECT * FROM stage_payments p ANTI JOIN bookings_deduped b ON b.pnr = p.booking_ref
