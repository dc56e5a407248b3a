latest_forms AS (
    SELECT *
    FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY submitted_at DESC, submission_id DESC
    ) = 1
),
latest_outcomes AS (
    SELECT *
    FROM outcomes
    QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY recorded_at DESC, outcome_id DESC
    ) = 1
)
