SELECT file_name, line_no,
    regexp_replace(line_text, '(^|[^,])"([^,]|$)', '\1\2', 'g') AS stripped_text,
    CAST(length(line_text) - length(stripped_text) AS INTEGER) AS quotes_removed
FROM export_lines
