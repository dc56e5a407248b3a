WITH $usable,
scored AS (
    SELECT {'model_name': model_name, 'feature': feature, 'category': category} AS grp, label, score
    FROM (
        SELECT model_name, label, score, $categorical_pairs
        FROM usable
        JOIN responses USING (response_id)
        WHERE data_split = 'test'
    )
    WHERE category IS NOT NULL
),
$steps
SELECT unnest(grp), n_rows, n_positive, mean_score, average_precision, roc_auc
FROM ranking
JOIN (SELECT grp, avg(score) AS mean_score FROM scored GROUP BY grp) USING (grp)
