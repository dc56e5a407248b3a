WITH $tried,
runs AS (
    SELECT
        run_id,
        arg_min(candidate, trial_no) AS candidate, arg_min(direction, trial_no) AS direction,
        count(*) AS n_trials, count(value) AS n_usable
    FROM tried
    GROUP BY run_id
),
best AS (
    SELECT run_id, trial_no AS best_trial_no, value AS best_value, params AS best_params
    FROM tried
    WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY sense * value DESC, trial_no) = 1
)
SELECT * FROM runs LEFT JOIN best USING (run_id)
