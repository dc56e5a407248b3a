WITH $answers,
cells AS (
    SELECT response_id, feature, value FROM answers
    UNION ALL
    SELECT
        response_id, 'depression_label',
        CASE WHEN depression_label IN (0, 1) THEN depression_label END
    FROM responses
),
pairs AS (
    SELECT
        a.feature AS column_a, b.feature AS column_b,
        CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
        CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM cells AS a
    JOIN cells AS b USING (response_id)
)
SELECT
    column_a, column_b, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY column_a, column_b
