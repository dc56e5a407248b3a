WITH forms AS (
    SELECT *
    FROM (SELECT true AS is_train, * FROM responses UNION ALL SELECT false, * FROM holdout)
    WHERE depression_label IN (0, 1)
),
cells AS (
    SELECT is_train, feature, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (SELECT is_train, $numeric_pairs FROM forms)
    UNION ALL
    SELECT is_train, 'depression_label', depression_label FROM forms
)
SELECT
    feature AS column_name,
    avg(value) FILTER (is_train) AS train_mean,
    avg(value) FILTER (NOT is_train) AS test_mean,
    avg((value IS NULL)::INT) FILTER (is_train) AS train_missing,
    avg((value IS NULL)::INT) FILTER (NOT is_train) AS test_missing,
    abs(train_mean - test_mean) / greatest(abs(train_mean), 1e-9) AS relative_gap,
    coalesce(relative_gap < 0.5, false) AS passed
FROM cells
GROUP BY feature
