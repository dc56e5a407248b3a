WITH forms AS (SELECT response_id AS id, * FROM holdout), $term_scores
SELECT id AS response_id, stage, score, (score >= 0.5)::INT AS predicted FROM served
