WITH $answers, $top_features
SELECT place, feature, correlation, n_pairs FROM top_features
