WITH forms AS (SELECT response_id AS id, * FROM holdout WHERE depression_label IN (0, 1)),
$term_scores,
scored AS (
    SELECT stage AS grp, depression_label AS label, score FROM term_scores JOIN forms USING (id)
),
$steps
SELECT
    grp AS stage, n_rows, average_precision AS pr_auc, roc_auc,
    row_number() OVER (ORDER BY round(average_precision, 9) DESC, grp)::INT AS place
FROM ranking
