WITH $latest
SELECT response_id, submission_id, outcome_id, $features, depression_label
FROM latest_forms
JOIN latest_outcomes USING (response_id)
WHERE depression_label IN (0, 1)
