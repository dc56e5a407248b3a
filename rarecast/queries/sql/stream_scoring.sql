WITH forms AS (SELECT DISTINCT submission_id AS id, * FROM submissions), $term_scores
SELECT submission_id, response_id, score, (score >= 0.5)::INT AS predicted
FROM served
JOIN forms USING (id)
