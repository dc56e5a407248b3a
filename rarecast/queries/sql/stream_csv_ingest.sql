WITH $lines
SELECT
    file_path, count(*) - count(reason) AS n_accepted,
    count(*) FILTER (reason IS NULL AND try_cast(fields[13] AS BIGINT) = 1) AS n_positive,
    count(reason) AS n_quarantined
FROM judged
GROUP BY file_path
