WITH forms AS (
    SELECT 'holdout' AS source, count(*) OVER () AS size, * FROM holdout
    UNION ALL BY NAME
    SELECT 'submissions' AS source, count(*) OVER () AS size, *
    FROM (SELECT DISTINCT * FROM submissions)
)
SELECT
    source, feature, category, count(*) AS n_rows, count(*) / size AS share,
    min(response_id) AS first_response_id
FROM (SELECT source, size, response_id, $categorical_pairs FROM forms)
ANTI JOIN (SELECT $categorical_pairs FROM responses WHERE depression_label IN (0, 1))
    USING (feature, category)
WHERE category IS NOT NULL
GROUP BY source, size, feature, category
