WITH $usable
SELECT
    model_name, scored_at::DATE AS day,
    count(*) FILTER (score >= 0.5 AND label = 1) AS tp,
    count(*) FILTER (score >= 0.5 AND label = 0) AS fp,
    count(*) FILTER (score < 0.5 AND label = 1) AS fn,
    count(*) FILTER (score < 0.5 AND label = 0) AS tn,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    $balanced_accuracy
FROM usable
GROUP BY model_name, day
