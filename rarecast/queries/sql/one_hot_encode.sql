WITH train AS (SELECT * FROM responses WHERE depression_label IN (0, 1)),
vocabulary AS (
    SELECT *, row_number() OVER (ORDER BY feature_no, site_id, category) - 1 AS entry
    FROM (
        SELECT feature_no, NULL AS site_id, category FROM (SELECT $categorical_pairs FROM train)
        UNION
        SELECT 12, site_id, site_id::VARCHAR FROM train
    )
    WHERE category IS NOT NULL
),
given AS (
    SELECT response_id, feature_no, category
    FROM (SELECT response_id, $categorical_pairs FROM holdout)
    UNION ALL
    SELECT response_id, 12, site_id::VARCHAR FROM holdout
)
SELECT
    response_id, (SELECT count(*) FROM vocabulary) AS width,
    coalesce(list(entry ORDER BY entry) FILTER (entry IS NOT NULL), []) AS active
FROM given
LEFT JOIN vocabulary USING (feature_no, category)
GROUP BY response_id
