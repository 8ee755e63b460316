-- uses: judged_json_lines, judged_csv_lines
SELECT line_id, source_name, file_name, line_no, line_text, reason
FROM (FROM judged_json_lines UNION ALL BY NAME FROM judged_csv_lines)
WHERE reason IS NOT NULL
