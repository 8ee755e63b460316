-- uses: lookup_rows
SELECT rate_date, pkr_per_unit, nullif(COLUMNS(* EXCLUDE (rate_date, pkr_per_unit)), '') FROM lookup_rows
