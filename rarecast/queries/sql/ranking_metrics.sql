WITH $usable, scored AS (FROM usable), $steps
SELECT grp.*, n_rows, n_positive, average_precision, roc_auc FROM ranking
