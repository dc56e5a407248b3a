WITH $usable, scored AS (FROM usable), $steps,
chosen AS (SELECT grp.*, threshold, f1 FROM best),
counted AS (
    SELECT
        model_name, threshold, f1 AS validation_f1,
        count(*) FILTER (score >= threshold AND label = 1) AS tp,
        count(*) FILTER (score >= threshold AND label = 0) AS fp,
        count(*) FILTER (score < threshold AND label = 1) AS fn,
        count(*) FILTER (score < threshold AND label = 0) AS tn
    FROM scored
    JOIN chosen USING (model_name)
    WHERE scored.data_split = 'test' AND chosen.data_split = 'validation'
    GROUP BY model_name, threshold, f1
)
SELECT
    counted.*, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, $balanced_accuracy,
    chosen.f1 AS in_sample_f1
FROM counted
JOIN chosen USING (model_name)
WHERE chosen.data_split = 'test'
