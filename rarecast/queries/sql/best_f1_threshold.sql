WITH $usable, scored AS (FROM usable), $steps
SELECT
    grp.*, threshold, f1, tp / (tp + fp) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, tp + fp AS n_flagged, n_thresholds
FROM best
