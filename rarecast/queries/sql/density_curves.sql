WITH $answers,
grid AS (
    SELECT
        feature, std * pow(n_values, -0.2) AS bandwidth, point_no::INT AS point_no,
        min_value + point_no * (max_value - min_value) / 199 AS x
    FROM (SELECT feature, $described FROM answers GROUP BY feature), range(200) AS points(point_no)
    WHERE min_value < max_value
)
SELECT
    feature, point_no, x, bandwidth,
    sum(n * exp(-pow((x - value) / bandwidth, 2) / 2))
        / sum(n) / bandwidth / sqrt(2 * pi()) AS density
FROM grid
JOIN (SELECT feature, value, count(*) AS n FROM answers WHERE value IS NOT NULL GROUP BY ALL)
    USING (feature)
GROUP BY feature, point_no, x, bandwidth
