WITH forms AS (SELECT response_id AS id, * FROM holdout WHERE depression_label IN (0, 1)),
$term_scores,
scored AS (SELECT stage AS grp, depression_label AS label, score FROM served JOIN forms USING (id)),
$steps
SELECT
    grp AS stage, n_rows, n_positive / n_rows AS positive_rate, threshold, tp, fp, fn, tn, f1,
    $balanced_accuracy, average_precision AS pr_auc, roc_auc
FROM ranking
JOIN best USING (grp)
