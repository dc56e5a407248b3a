WITH $answers, $top_features,
classes AS (
    SELECT depression_label::DOUBLE AS value FROM responses WHERE depression_label IN (0, 1)
),
described AS (
    SELECT feature, $described FROM answers GROUP BY feature
    UNION ALL
    SELECT 'depression_label', $described FROM classes
),
gaps AS (
    SELECT feature, raw IS NULL OR isnan(raw) AS gap FROM (SELECT $numeric_pairs FROM responses)
    UNION ALL SELECT feature, category IS NULL FROM (SELECT $categorical_pairs FROM responses)
    UNION ALL SELECT 'depression_label', depression_label IS NULL FROM responses
)
SELECT
    feature AS subject,
    unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']) AS statistic,
    unnest([n_values, mean, std, min_value, p25, p50, p75, max_value]) AS value
FROM described
UNION ALL
SELECT feature, 'missing', count(*) FILTER (gap) FROM gaps GROUP BY feature
UNION ALL
SELECT feature, 'corr_with_target', correlation
FROM (SELECT DISTINCT feature FROM answers)
LEFT JOIN target_correlations USING (feature)
UNION ALL
SELECT
    'table', unnest(['n_rows', 'n_cols', 'duplicates']),
    unnest([count(*), 13, count(*) - count(DISTINCT (form, depression_label))])
FROM (SELECT depression_label, $form AS form FROM responses)
UNION ALL
SELECT
    'table', unnest(['n_negative', 'n_positive', 'positive_rate']),
    unnest([count(*) FILTER (value = 0), count(*) FILTER (value = 1), avg(value)])
FROM classes
