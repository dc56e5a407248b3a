WITH $latest,
applied AS (
    SELECT
        sent.*, kept.depression_label,
        CASE WHEN kept.response_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM latest_forms AS sent
    LEFT JOIN responses AS kept ON sent.response_id = kept.response_id
    WHERE kept.response_id IS NULL OR sent.submitted_at > kept.submitted_at
)
SELECT response_id, action, submission_id, site_id, $features, depression_label
FROM (
    SELECT * FROM applied
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM responses ANTI JOIN applied USING (response_id)
)
