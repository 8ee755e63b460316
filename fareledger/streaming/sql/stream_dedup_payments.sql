-- uses: stage_payments
SELECT DISTINCT * FROM stage_payments
