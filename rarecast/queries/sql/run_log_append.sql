WITH $results,
metrics AS (
    SELECT
        run_id, candidate_pos,
        candidate || '__' || unnest([scoring || '_mean', scoring || '_std', 'fit_time_s'])
            AS entry_name,
        unnest([mean_score, std_score, fit_time_s]) AS value
    FROM results
    WHERE scores IS NOT NULL
)
SELECT run_id, entry_name, arg_max(value, candidate_pos) AS metric_value
FROM metrics
ANTI JOIN (SELECT * FROM run_log WHERE kind = 'metric') USING (run_id, entry_name)
WHERE value IS NOT NULL
GROUP BY run_id, entry_name
