WITH $answers,
scoped AS (
    SELECT feature, unnest(['all', depression_label::VARCHAR]) AS scope, value
    FROM answers
    WHERE value IS NOT NULL
),
boxes AS (
    SELECT
        feature, scope, $described,
        p25 - 1.5 * (p75 - p25) - 1e-9 AS low, p75 + 1.5 * (p75 - p25) + 1e-9 AS high
    FROM scoped
    WHERE scope IN ('all', '0', '1')
    GROUP BY feature, scope
)
SELECT
    feature, scope, n_values, p25 AS q1, p50 AS median, p75 AS q3,
    least(min(value) FILTER (value BETWEEN low AND high), p25) AS whisker_low,
    greatest(max(value) FILTER (value BETWEEN low AND high), p75) AS whisker_high,
    count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high) AS n_above
FROM scoped
JOIN boxes USING (feature, scope)
GROUP BY feature, scope, n_values, p25, p50, p75
