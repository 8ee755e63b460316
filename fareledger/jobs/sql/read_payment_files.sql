-- uses: judged_csv_lines
SELECT fields[1] AS payment_id, fields[2] AS booking_ref, event_at_utc, amount, fields[5] AS currency,
       fields[6] AS method,
       fields[7] AS payment_status
FROM judged_csv_lines
WHERE reason IS NULL
