-- The data lines with their fields, which are null unless there are 13 well-formed ones.
lines AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){13}')
        THEN list_transform(
            list_transform(
                regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            ),
            lambda f: CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null', 'None') THEN f END
        ) END AS fields
    FROM csv_lines
    WHERE split_part(file_path, '/', -1) = 'survey.csv' AND line_no <> 1 AND line_text <> ''
),
cells AS (
    SELECT
        *,
        regexp_full_match(field, '-?[0-9]{1,15}') AS is_whole,
        regexp_full_match(field, '-?[0-9]{1,15}(\.[0-9]+)?') AS is_number
    FROM (
        SELECT
            file_path, line_no, unnest(fields) AS field, unnest(range(1, 14)) AS position,
            unnest($column_names) AS column_name
        FROM lines
        WHERE fields IS NOT NULL
    )
),
judged AS (
    SELECT
        *,
        CASE WHEN fields IS NULL THEN 'bad_shape'
            WHEN bad_column IS NOT NULL THEN 'bad_number'
            WHEN coalesce(try_cast(fields[13] AS BIGINT), -1) NOT IN (0, 1) THEN 'bad_label'
        END AS reason
    FROM lines
    LEFT JOIN (
        SELECT file_path, line_no, arg_min(column_name, position) AS bad_column
        FROM cells
        WHERE (position IN (1, 10, 11, 12, 13) AND NOT is_whole)
            OR (position IN (3, 5, 6, 7, 8) AND NOT is_number)
        GROUP BY file_path, line_no
    ) USING (file_path, line_no)
)
