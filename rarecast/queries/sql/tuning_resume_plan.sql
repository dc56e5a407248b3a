WITH $tried
SELECT
    run_id,
    (30 - count(*) FILTER (finished))::INT AS trials_left,
    300 - round(coalesce(sum(seconds) FILTER (finished), 0), 6) AS seconds_left,
    count(*) FILTER (NOT finished) AS n_cut_off,
    max(trial_no)::BIGINT + 1 AS next_trial_no
FROM (SELECT *, trial_state IN ('complete', 'failed') AS finished FROM tried)
GROUP BY run_id
HAVING trials_left > 0 AND seconds_left > 0
