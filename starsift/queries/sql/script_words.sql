SELECT line_id, script_name, regexp_extract_all(coalesce(line_text, ''), '[^ \t\n\v\f\r]+') AS words
FROM script_lines
