WITH $tried
SELECT
    run_id, trial_no,
    sense * max(sense * value) OVER so_far AS best_so_far,
    value IS NOT NULL
        AND coalesce(sense * value > max(sense * value) OVER earlier, true) AS improved,
    sum(seconds) OVER so_far AS elapsed_s
FROM tried
WINDOW
    so_far AS (PARTITION BY run_id ORDER BY trial_no),
    earlier AS (
        PARTITION BY run_id ORDER BY trial_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
