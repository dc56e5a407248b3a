-- Parquet statistics leave NaN out, and DuckDB skips a range check that they seem to satisfy.
usable AS (
    SELECT *, depression_label AS label, {'model_name': model_name, 'data_split': data_split} AS grp
    FROM predictions
    WHERE depression_label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
)
