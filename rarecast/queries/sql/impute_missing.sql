WITH $answers, $terms,
numbers AS (
    SELECT
        response_id, list(coalesce(value, fill_value) ORDER BY feature_no) AS number,
        count(fill_value) FILTER (value IS NULL) AS n_numbers
    FROM answers
    LEFT JOIN terms USING (feature, feature_no)
    GROUP BY response_id
),
texts AS (
    SELECT
        response_id, list(coalesce(category, commonest) ORDER BY feature_no) AS text,
        count(commonest) FILTER (category IS NULL) AS n_texts
    FROM (SELECT response_id, $categorical_pairs FROM responses)
    LEFT JOIN (SELECT feature, category AS commonest FROM terms WHERE fill_value = 1)
        USING (feature)
    GROUP BY response_id
)
SELECT
    response_id, number[1] AS age, text[1] AS gender, number[2] AS daily_social_media_hours,
    text[2] AS platform_usage, number[3] AS sleep_hours, number[4] AS screen_time_before_sleep,
    number[5] AS academic_performance, number[6] AS physical_activity,
    text[3] AS social_interaction_level, number[7] AS stress_level, number[8] AS anxiety_level,
    number[9] AS addiction_level, (n_numbers + n_texts)::INT AS n_filled
FROM numbers
JOIN texts USING (response_id)
