WITH $answers, $terms
SELECT
    column_pos, concat_ws('_', feature, category) AS name, feature, category, fill_value, center,
    spread
FROM terms
