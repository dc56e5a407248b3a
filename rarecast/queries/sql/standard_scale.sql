WITH $answers,
fitted AS (
    SELECT
        feature, avg(value) AS center,
        CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS spread
    FROM answers
    WHERE depression_label IN (0, 1)
    GROUP BY feature
),
scaled AS (
    SELECT
        response_id,
        list(CASE WHEN isfinite(raw) THEN (raw - center) / spread END ORDER BY feature_no) AS z
    FROM (SELECT response_id, $numeric_pairs FROM holdout)
    LEFT JOIN fitted USING (feature)
    GROUP BY response_id
)
SELECT
    response_id, z[1] AS age, z[2] AS daily_social_media_hours, z[3] AS sleep_hours,
    z[4] AS screen_time_before_sleep, z[5] AS academic_performance, z[6] AS physical_activity,
    z[7] AS stress_level, z[8] AS anxiety_level, z[9] AS addiction_level
FROM scaled
