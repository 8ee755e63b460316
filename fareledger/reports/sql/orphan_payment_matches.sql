-- uses: orphaned_payments, bookings_deduped
WITH typed AS (
    SELECT *, translate(trim(booking_ref, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal,
           count(*) OVER (PARTITION BY booking_ref) AS orphan_events
    FROM orphaned_payments
), meant AS (
    SELECT *, translate(trim(pnr, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal
    FROM bookings_deduped
)
SELECT *, count(*) OVER (PARTITION BY booking_ref) AS candidates
FROM (
    SELECT booking_ref, pnr, source_feed, 'normalised' AS match_kind, orphan_events FROM typed JOIN meant USING (normal)
    UNION
    SELECT booking_ref, pnr, source_feed, 'one_character', orphan_events
    FROM typed t JOIN meant m
          ON t.amount = m.fare_amount AND t.currency = m.fare_currency AND len(t.normal) = len(m.normal)
    WHERE len([i FOR i IN generate_series(1, len(t.normal)) IF t.normal[i] <> m.normal[i]]) = 1
)
