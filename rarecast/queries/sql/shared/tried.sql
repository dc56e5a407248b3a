tried AS (
    SELECT
        *,
        CASE WHEN trial_state = 'complete' AND isfinite(objective) THEN objective END AS value,
        CASE WHEN isfinite(duration_s) THEN duration_s ELSE 0 END AS seconds,
        CASE first(direction) OVER (PARTITION BY run_id ORDER BY trial_no)
            WHEN 'minimize' THEN -1 ELSE 1 END AS sense
    FROM (SELECT DISTINCT * FROM trials)
)
