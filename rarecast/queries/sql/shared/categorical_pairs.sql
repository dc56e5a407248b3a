unnest(['gender', 'platform_usage', 'social_interaction_level']) AS feature,
unnest(range(9, 12)) AS feature_no,
unnest([gender, platform_usage, social_interaction_level]) AS category
