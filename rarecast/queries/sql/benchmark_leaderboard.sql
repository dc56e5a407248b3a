WITH $results
SELECT
    run_id, candidate_pos, candidate, n_folds::INT AS n_folds, mean_score, std_score, fit_time_s,
    place, place = 1 AND scores IS NOT NULL AS is_best
FROM placed
