results AS (
    SELECT
        *,
        coalesce(len(per_fold), 0) AS n_folds,
        CASE WHEN n_folds > 0 AND len(list_filter(per_fold, lambda x: isfinite(x))) = n_folds
            THEN per_fold END AS scores,
        list_avg(scores) AS mean_score,
        list_stddev_pop(scores) AS std_score,
        list_avg(list_filter(fit_seconds, lambda x: isfinite(x))) AS fit_time_s
    FROM (SELECT DISTINCT * FROM cv_results)
),
placed AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY run_id ORDER BY round(mean_score, 12) DESC NULLS LAST, candidate_pos
        )::INT AS place
    FROM results
)
