-- uses: payment_reconciliation
SELECT * FROM payment_reconciliation
WHERE has_any_captured AND NOT currency_was_defaulted AND difference_pkr NOT BETWEEN -1 AND 1
