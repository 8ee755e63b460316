-- The mart under the lookups as the pending changes leave them.
-- uses: sync_reference_data
WITH airlines AS (SELECT airline_code, feed FROM sync_reference_data WHERE lookup_name = 'airlines'),
     airports AS (SELECT iata_code, timezone FROM sync_reference_data WHERE lookup_name = 'airports'),
     fx_rates AS (SELECT rate_date, currency, pkr_per_unit FROM sync_reference_data WHERE lookup_name = 'fx_rates'),
     status_codes AS (SELECT feed, raw_status, canonical_status FROM sync_reference_data
          WHERE lookup_name = 'status_codes')
SELECT * FROM (
-- include: net_bookings_mart
)
