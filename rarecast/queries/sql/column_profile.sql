WITH counted AS (
    SELECT
        unnest($column_names) AS column_name,
        unnest(range(13))::INT AS column_pos,
        count(*) AS n_rows,
        count(*) - unnest([
            count(age), count(gender), count(*) FILTER (NOT isnan(daily_social_media_hours)),
            count(platform_usage), count(*) FILTER (NOT isnan(sleep_hours)),
            count(*) FILTER (NOT isnan(screen_time_before_sleep)),
            count(*) FILTER (NOT isnan(academic_performance)),
            count(*) FILTER (NOT isnan(physical_activity)),
            count(social_interaction_level), count(stress_level), count(anxiety_level),
            count(addiction_level), count(depression_label)
        ]) AS n_missing
    FROM responses
)
SELECT
    column_name, column_pos,
    CASE WHEN column_pos IN (1, 3, 8) THEN 'string'
        WHEN column_pos IN (2, 4, 5, 6, 7) THEN 'double'
        ELSE 'bigint' END AS data_type,
    n_rows, n_missing, 100 * n_missing / nullif(n_rows, 0) AS missing_pct,
    row_number() OVER (ORDER BY n_missing, column_pos)::INT AS place
FROM counted
