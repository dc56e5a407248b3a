WITH $latest
SELECT
    response_id,
    CASE WHEN submission_id IS NULL THEN 'no_features'
        WHEN depression_label IN (0, 1) THEN 'labelled'
        ELSE 'unlabelled' END AS status,
    submission_id, outcome_id, $features, depression_label
FROM latest_forms
FULL JOIN latest_outcomes USING (response_id)
