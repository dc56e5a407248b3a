SELECT
    file_path,
    (len(string_split(file_path, '/')) - 1)::INT AS depth,
    count(*) FILTER (line_no <> 1 AND line_text <> '') AS n_data_lines,
    bool_or(
        line_no = 1
        AND string_split(regexp_replace(line_text, '^\x{FEFF}', ''), ',') = $column_names
    ) AS header_ok
FROM csv_lines
WHERE split_part(file_path, '/', -1) = 'survey.csv'
GROUP BY file_path
