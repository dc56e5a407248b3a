SELECT day, feature, n_rows, n_missing, mean, std, min_value, max_value
FROM (
    SELECT
        day, feature, count(*) AS n_rows, count(*) FILTER (raw IS NULL OR isnan(raw)) AS n_missing,
        $described
    FROM (
        SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value
        FROM (
            SELECT submitted_at::DATE AS day, $numeric_pairs
            FROM (SELECT DISTINCT * FROM submissions)
        )
    )
    GROUP BY day, feature
)
