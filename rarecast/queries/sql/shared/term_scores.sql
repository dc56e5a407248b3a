-- Needs forms, with an id and the features. Scores each with every stage.
term_scores AS (
    SELECT id, stage, 1 / (1 + exp(-list_sum(list(part ORDER BY term_id)))) AS score
    FROM (
        SELECT
            forms.id, stage, term_id,
            weight * (
                CASE WHEN isfinite(raw) THEN raw
                    WHEN given.category IS NOT NULL
                        THEN (given.category IS NOT DISTINCT FROM term.category)::DOUBLE
                    ELSE fill_value END - center
            ) / coalesce(nullif(spread, 0), 1) AS part
        FROM forms
        CROSS JOIN model_terms AS term
        LEFT JOIN (SELECT id, $numeric_pairs FROM forms) AS measured
            ON measured.id = forms.id AND measured.feature = term.feature
        LEFT JOIN (SELECT id, $categorical_pairs FROM forms) AS given
            ON given.id = forms.id AND given.feature = term.feature
    )
    GROUP BY id, stage
),
served AS (
    SELECT *
    FROM term_scores
    WHERE stage = (SELECT max(stage) FROM model_terms WHERE stage IN ('final', 'baseline'))
)
