-- One row per response and numeric feature. The value is null unless it is finite.
answers AS (
    SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (SELECT response_id, site_id, depression_label, $numeric_pairs FROM responses)
)
