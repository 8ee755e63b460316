-- uses: lookup_rows
WITH versions AS (
    SELECT *,
           CASE lookup_name WHEN 'airlines' THEN [airline_code] WHEN 'airports' THEN [iata_code]
                WHEN 'fx_rates' THEN [rate_date::VARCHAR, currency]
                WHEN 'status_codes' THEN [feed, raw_status] END AS key,
           (airline_name, feed, airport_name, city, country_code, timezone, pkr_per_unit, canonical_status,
                notes) AS content
    FROM (
        FROM lookup_rows
        UNION ALL BY NAME
        FROM reference_changes
        WHERE changed_at
              > ifnull((SELECT last_processed_at FROM ingest_cursors WHERE source_name = 'reference_data'), '-infinity')
    )
)
SELECT * EXCLUDE (change_id, changed_at, key, content),
       CASE WHEN first_value(change_id) OVER history IS NOT NULL THEN 'inserted'
            WHEN first_value(content) OVER history IS DISTINCT FROM content THEN 'updated'
            ELSE 'unchanged' END AS action
FROM versions
WHERE list_count(key) = len(key)
WINDOW history AS (PARTITION BY lookup_name, key ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY lead(change_id) OVER history IS NULL
