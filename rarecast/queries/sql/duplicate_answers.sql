SELECT min(response_id) AS first_id, max(response_id) AS last_id, count(*) - 1 AS n_duplicates
FROM (SELECT response_id, depression_label, $form AS form FROM responses)
GROUP BY form, depression_label
HAVING count(*) > 1
