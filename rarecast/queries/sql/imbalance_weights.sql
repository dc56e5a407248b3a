SELECT
    response_id, depression_label,
    count(*) OVER ()
        / count(DISTINCT depression_label) OVER ()
        / count(*) OVER (PARTITION BY depression_label) AS weight_balanced,
    (1 + 9 * depression_label)::DOUBLE AS weight_fixed
FROM responses
WHERE depression_label IN (0, 1)
