-- The twelve features as one value in which NaN has become null.
{
    'texts': [gender, platform_usage, social_interaction_level],
    'wholes': [age, stress_level, anxiety_level, addiction_level],
    'doubles': list_transform(
        [
            daily_social_media_hours, sleep_hours, screen_time_before_sleep, academic_performance,
            physical_activity
        ],
        lambda x: CASE WHEN NOT isnan(x) THEN x END
    )
}
