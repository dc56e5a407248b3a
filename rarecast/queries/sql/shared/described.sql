count(value) AS n_values,
avg(value) AS mean,
CASE WHEN count(value) > 1 AND min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS std,
min(value) AS min_value,
quantile_cont(value, 0.25) AS p25,
quantile_cont(value, 0.5) AS p50,
quantile_cont(value, 0.75) AS p75,
max(value) AS max_value
