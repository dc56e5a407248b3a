WITH $lines
SELECT
    file_path, column_name, count(*) AS n_lines, count(*) - count(field) AS n_missing,
    CASE WHEN count(*) FILTER (is_whole) = count(*) THEN 'bigint'
        WHEN count(*) FILTER (is_number) = count(field) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_path, column_name
