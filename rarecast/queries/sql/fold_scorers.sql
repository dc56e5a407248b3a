WITH $usable,
scored AS (
    SELECT {'model_name': model_name, 'fold': fold} AS grp, label, score
    FROM usable
    WHERE data_split = 'validation' AND fold IS NOT NULL
),
$steps,
decided AS (
    SELECT
        grp, count(*) FILTER (score > 0.5) AS flagged,
        count(*) FILTER (score > 0.5 AND label = 1) AS hits
    FROM scored
    GROUP BY grp
)
SELECT
    ranking.grp.model_name, ranking.grp.fold, n_rows, average_precision, roc_auc,
    2 * hits / greatest(flagged + n_positive, 1) AS f1, hits / greatest(n_positive, 1) AS recall
FROM ranking
JOIN decided USING (grp)
