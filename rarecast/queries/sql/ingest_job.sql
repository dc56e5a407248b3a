WITH $lines,
totals AS (
    SELECT
        count(reason) AS n_bad,
        count(*) - n_bad AS n,
        count(*) FILTER (reason IS NULL AND try_cast(fields[13] AS BIGINT) = 1) AS p,
        (n + 4) // 5 AS n_test,
        coalesce((2 * n_test * p + n) // nullif(2 * n, 0), 0) AS p_test
    FROM judged
)
SELECT 'train' AS destination, n - n_test AS n_rows, p - p_test AS n_positive FROM totals
UNION ALL SELECT 'test', n_test, p_test FROM totals
UNION ALL SELECT 'quarantine', n_bad, NULL FROM totals
