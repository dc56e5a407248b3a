WITH $answers, $terms,
given AS (
    SELECT response_id, $numeric_pairs FROM holdout
    UNION ALL BY NAME
    SELECT response_id, $categorical_pairs FROM holdout
),
encoded AS (
    SELECT
        response_id, column_pos,
        (
            coalesce(
                CASE WHEN isfinite(raw) THEN raw END,
                (given.category = terms.category)::DOUBLE,
                fill_value
            ) - center
        ) / spread AS value
    FROM given
    LEFT JOIN terms USING (feature)
)
SELECT
    response_id,
    coalesce(list(value ORDER BY column_pos) FILTER (column_pos IS NOT NULL), []) AS features
FROM encoded
GROUP BY response_id
