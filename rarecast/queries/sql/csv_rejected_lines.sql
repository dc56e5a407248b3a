WITH $lines
SELECT
    file_path, line_no, reason,
    CASE reason WHEN 'bad_label' THEN 'depression_label' ELSE bad_column END AS column_name,
    line_text
FROM judged
WHERE reason IS NOT NULL
