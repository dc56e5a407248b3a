"""Classification metrics as SQL expressions over the confusion counts tp, fp, fn and tn."""

from rarecast.functions.arrays import array_sum
from rarecast.functions.values import double, ratio_or_zero

DEFAULT_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

ROWS = "(tp + fp + fn + tn)"
PRECISION = ratio_or_zero("tp", "tp + fp")
RECALL = ratio_or_zero("tp", "tp + fn")
F1 = ratio_or_zero("2 * tp", "2 * tp + fp + fn")

_NEGATIVE_PRECISION = ratio_or_zero("tn", "tn + fn")
_NEGATIVE_RECALL = ratio_or_zero("tn", "tn + fp")
_NEGATIVE_F1 = ratio_or_zero("2 * tn", "2 * tn + fp + fn")

# Mean recall over the classes present in the labels.
BALANCED_ACCURACY = (
    f"({RECALL} + {_NEGATIVE_RECALL}) / (int(tp + fn > 0) + int(tn + fp > 0))"
)

# F1 / 2 to 25 decimal places. Doubles would produce false ties above roughly 1e8 rows.
_F1_SORT_KEY = "CAST(tp AS decimal(13)) / CAST(2 * tp + fp + fn AS decimal(24))"

# Aggregate returning the F1-maximizing threshold (lowest on ties) and its confusion counts.
BEST_F1_THRESHOLD_AGG = f"max_by(struct(score AS threshold, tp, fp, fn, tn), struct({_F1_SORT_KEY}, -score))"


def predicted_class(threshold: float) -> str:
    """Predict 1 if ``score`` is at or above the threshold, otherwise 0."""
    return f"int(score >= {double(threshold)})"


def confusion_counts(predicted_positive: str) -> dict[str, str]:
    """Aggregate ``positives`` and ``negatives`` into confusion counts for the given predicate."""
    return {
        "tp": f"sum(if({predicted_positive}, positives, 0))",
        "fp": f"sum(if({predicted_positive}, negatives, 0))",
        "fn": f"sum(if({predicted_positive}, 0, positives))",
        "tn": f"sum(if({predicted_positive}, 0, negatives))",
    }


def classification_report_entries() -> str:
    """Build the report as an array: observed classes, accuracy, and macro and weighted averages."""
    negative = _entry(
        "0", _NEGATIVE_PRECISION, _NEGATIVE_RECALL, _NEGATIVE_F1, "tn + fp"
    )
    positive = _entry("1", PRECISION, RECALL, F1, "tp + fn")
    classes = (
        f"array_compact(array(if(tn + fp + fn > 0, {negative}, NULL), "
        f"if(tp + fp + fn > 0, {positive}, NULL)))"
    )
    metrics = ("item.precision", "item.recall", "item.f1")
    accuracy = f"(tp + tn) / {ROWS}"
    macro = [f"{array_sum(classes, m)} / size({classes})" for m in metrics]
    weighted = [
        f"{array_sum(classes, m + ' * item.support')} / {ROWS}" for m in metrics
    ]
    overall = (
        _entry("accuracy", accuracy, accuracy, accuracy, ROWS),
        _entry("macro avg", *macro, ROWS),
        _entry("weighted avg", *weighted, ROWS),
    )
    return f"concat({classes}, array({', '.join(overall)}))"


def _entry(name: str, precision: str, recall: str, f1: str, support: str) -> str:
    return (
        f"struct('{name}' AS entry, {precision} AS precision, {recall} AS recall, "
        f"{f1} AS f1, {support} AS support)"
    )
