WITH current_entries AS (
    SELECT *
    FROM run_log
    QUALIFY row_number() OVER (
        PARTITION BY run_id, kind, entry_name ORDER BY logged_at DESC, entry_id DESC
    ) = 1
),
best AS (
    SELECT run_id, entry_name AS best_metric, try_cast(entry_value AS DOUBLE) AS best_value
    FROM current_entries
    WHERE kind = 'metric'
        AND (ends_with(entry_name, '_mean') OR starts_with(entry_name, 'tuned_'))
        AND regexp_full_match(entry_value, '-?[0-9]{1,15}(\.[0-9]+)?')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY best_value DESC, entry_name) = 1
),
runs AS (
    SELECT
        run_id,
        last(run_name ORDER BY logged_at, entry_id) AS run_name,
        any_value(entry_value) FILTER (kind = 'param' AND entry_name = 'cv_folds') AS cv_folds,
        any_value(entry_value) FILTER (kind = 'param' AND entry_name = 'scoring') AS scoring,
        any_value(entry_value) FILTER (kind = 'param' AND entry_name = 'imbalance_strategy')
            AS imbalance_strategy,
        any_value(entry_value) FILTER (kind = 'param' AND entry_name = 'seed') AS seed,
        count(*) FILTER (kind = 'param') AS n_params,
        count(*) FILTER (kind = 'metric') AS n_metrics
    FROM current_entries
    GROUP BY run_id
)
SELECT * FROM runs LEFT JOIN best USING (run_id)
