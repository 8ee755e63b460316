-- The four lookups as one table.
SELECT 'airlines' AS lookup_name, * FROM airlines
UNION ALL BY NAME SELECT 'airports' AS lookup_name, * FROM airports
UNION ALL BY NAME SELECT 'fx_rates' AS lookup_name, * FROM fx_rates
UNION ALL BY NAME SELECT 'status_codes' AS lookup_name, * FROM status_codes
