-- The encoding fitted on the labelled responses. Needs answers.
terms AS (
    SELECT *, (row_number() OVER (ORDER BY feature_no, category) - 1)::INT AS column_pos
    FROM (
        SELECT
            feature, feature_no, NULL AS category, fill_value,
            avg(coalesce(value, fill_value)) AS center,
            CASE WHEN min(value) = max(value) THEN 1
                ELSE stddev_pop(coalesce(value, fill_value)) END AS spread
        FROM (
            SELECT *, quantile_cont(value, 0.5) OVER (PARTITION BY feature) AS fill_value
            FROM answers
            WHERE depression_label IN (0, 1)
        )
        WHERE fill_value IS NOT NULL
        GROUP BY feature, feature_no, fill_value
        UNION ALL
        SELECT
            feature, feature_no, category,
            (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1)::DOUBLE,
            0, 1
        FROM (SELECT $categorical_pairs FROM responses WHERE depression_label IN (0, 1))
        WHERE category IS NOT NULL
        GROUP BY feature, feature_no, category
    )
)
