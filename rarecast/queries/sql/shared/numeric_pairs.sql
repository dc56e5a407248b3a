unnest([
    'age', 'daily_social_media_hours', 'sleep_hours', 'screen_time_before_sleep',
    'academic_performance', 'physical_activity', 'stress_level', 'anxiety_level', 'addiction_level'
]) AS feature,
unnest(range(9)) AS feature_no,
unnest([
    age, daily_social_media_hours, sleep_hours, screen_time_before_sleep,
    academic_performance, physical_activity, stress_level, anxiety_level, addiction_level
]) AS raw
