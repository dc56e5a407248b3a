SELECT
    test.response_id, count(*) AS n_matches,
    count(*) FILTER (depression_label = 1) AS n_positive_matches,
    min(train.response_id) AS first_match_id
FROM (SELECT response_id, $form AS form FROM holdout) AS test
JOIN (SELECT response_id, depression_label, $form AS form FROM responses) AS train
    ON test.form IS NOT DISTINCT FROM train.form
WHERE depression_label IN (0, 1)
GROUP BY test.response_id
