WITH $lines
SELECT
    file_path,
    line_no,
    row_number() OVER (ORDER BY file_path, line_no) - 1 AS row_no,
    fields[1]::BIGINT AS age,
    fields[2] AS gender,
    fields[3]::DOUBLE AS daily_social_media_hours,
    fields[4] AS platform_usage,
    fields[5]::DOUBLE AS sleep_hours,
    fields[6]::DOUBLE AS screen_time_before_sleep,
    fields[7]::DOUBLE AS academic_performance,
    fields[8]::DOUBLE AS physical_activity,
    fields[9] AS social_interaction_level,
    fields[10]::BIGINT AS stress_level,
    fields[11]::BIGINT AS anxiety_level,
    fields[12]::BIGINT AS addiction_level,
    fields[13]::BIGINT AS depression_label
FROM judged
WHERE reason IS NULL OR reason = 'bad_label'
