-- Needs scored, with a struct grp that names the group, a label and a score.
steps AS (
    SELECT
        *,
        (sum(pos) OVER (PARTITION BY grp ORDER BY score DESC))::BIGINT AS tp,
        (sum(neg) OVER (PARTITION BY grp ORDER BY score DESC))::BIGINT AS fp,
        (sum(pos) OVER (PARTITION BY grp))::BIGINT AS n_pos,
        (sum(neg) OVER (PARTITION BY grp))::BIGINT AS n_neg
    FROM (
        SELECT grp, score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
        FROM scored
        GROUP BY grp, score
    )
),
ranking AS (
    SELECT
        grp, n_pos + n_neg AS n_rows, n_pos AS n_positive,
        coalesce(sum(pos / nullif(n_pos, 0) * tp / (tp + fp)), 0) AS average_precision,
        sum(neg * (tp - pos / 2)) / nullif(n_pos * n_neg, 0) AS roc_auc
    FROM steps
    GROUP BY grp, n_pos, n_neg
),
best AS (
    SELECT
        grp, score AS threshold, tp, fp, n_pos - tp AS fn, n_neg - fp AS tn,
        2 * tp / (tp + fp + n_pos) AS f1, count(*) OVER (PARTITION BY grp) AS n_thresholds
    FROM steps
    QUALIFY row_number() OVER (PARTITION BY grp ORDER BY f1 DESC, score) = 1
)
