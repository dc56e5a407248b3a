SELECT data_split, response_id, $features, depression_label
FROM (SELECT 'train' AS data_split, * FROM responses UNION ALL SELECT 'test', * FROM holdout)
WHERE depression_label IN (0, 1)
