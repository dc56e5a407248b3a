WITH $usable,
scored AS (SELECT model_name AS grp, label, score FROM usable WHERE data_split = 'test'),
$steps,
overall AS (
    SELECT
        model_name, count(*) AS n_rows, avg(label) AS positive_rate,
        count(DISTINCT fold) AS cv_folds
    FROM usable
    GROUP BY model_name
)
SELECT
    overall.*, ranking.n_rows AS n_test, n_positive / ranking.n_rows AS positive_rate_test,
    average_precision AS pr_auc, roc_auc, threshold, f1, $balanced_accuracy
FROM ranking
JOIN best USING (grp)
JOIN overall ON model_name = grp
