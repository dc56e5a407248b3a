WITH $answers
SELECT site_id, feature, $described FROM answers WHERE site_id IS NOT NULL GROUP BY site_id, feature
