WITH $results
SELECT
    run_id, ranking, candidate AS best_candidate, scoring, imbalance_strategy,
    per_fold AS best_per_fold, mean_score AS best_mean, std_score AS best_std
FROM placed
JOIN (
    SELECT run_id, list(candidate ORDER BY place) AS ranking
    FROM placed
    WHERE scores IS NOT NULL
    GROUP BY run_id
) USING (run_id)
WHERE place = 1
