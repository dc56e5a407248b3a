WITH $answers, $top_features,
chosen AS (
    SELECT feature, n_pairs, depression_label, value
    FROM answers
    JOIN top_features USING (feature)
    WHERE depression_label IN (0, 1) AND value IS NOT NULL
        AND (SELECT count(*) FROM top_features) > 1
),
grid AS (
    SELECT
        feature, depression_label, std * pow(n_values, -0.2) AS h, point_no::INT AS point_no,
        min_value - 3 * h + point_no * (max_value - min_value + 6 * h) / 199 AS x
    FROM
        (SELECT feature, depression_label, $described FROM chosen GROUP BY ALL),
        range(200) AS points(point_no)
    WHERE min_value < max_value
)
SELECT
    feature, depression_label, point_no, x,
    sum(n * exp(-pow((x - value) / h, 2) / 2) / n_pairs / h / sqrt(2 * pi())) AS density
FROM grid
JOIN (SELECT *, count(*) AS n FROM chosen GROUP BY ALL) USING (feature, depression_label)
GROUP BY feature, depression_label, point_no, x
