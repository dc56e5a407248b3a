WITH $answers,
layouts AS (
    SELECT
        feature,
        max_value - min_value AS r,
        greatest(
            least(r * pow(n_values, 1 / 3) / nullif(2 * (p75 - p25), 0), 2 * sqrt(n_values)),
            log2(n_values) + 1
        ) AS k,
        CASE WHEN r = 0 THEN 1
            WHEN feature_no IN (0, 6, 7, 8) THEN ceil(least(k, r) - 1e-9)
            ELSE ceil(k - 1e-9) END::INT AS n_bins,
        CASE WHEN r = 0 THEN min_value - 0.5 ELSE min_value END AS low,
        CASE WHEN r = 0 THEN 1 ELSE r / n_bins END AS width
    FROM (SELECT feature, feature_no, $described FROM answers GROUP BY feature, feature_no)
    WHERE n_values > 0
),
filled AS (
    SELECT
        feature, least(floor((value - low) / width + 1e-9), n_bins - 1)::INT AS bin, count(*) AS n
    FROM answers
    JOIN layouts USING (feature)
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT
    feature, bin, round(low + bin * width, 9) AS lower_edge,
    round(low + (bin + 1) * width, 9) AS upper_edge, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM layouts)
LEFT JOIN filled USING (feature, bin)
