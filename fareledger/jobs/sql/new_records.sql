-- The record time of every source row that lies after its source's cursor.
-- uses: event_index
SELECT source_name, event_at
FROM (SELECT source_name, event_at FROM event_index
      UNION ALL SELECT 'reference_data', changed_at FROM reference_changes)
LEFT JOIN ingest_cursors USING (source_name)
WHERE event_at > ifnull(last_processed_at, '-infinity')
