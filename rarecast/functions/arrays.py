"""SQL expressions for statistics over small double arrays, such as per-fold scores."""

from rarecast.functions.values import is_finite


def array_sum(values: str, element_expr: str = "item") -> str:
    """Sum ``element_expr`` over an array, with each element bound to ``item``."""
    return f"aggregate({values}, 0D, (total, item) -> total + {element_expr})"


def array_mean(values: str) -> str:
    """Return the mean of the elements, or null for an empty array."""
    return f"try_divide({array_sum(values)}, size({values}))"


def array_stddev(values: str, mean: str) -> str:
    """Return the population standard deviation around ``mean``; exactly 0 for a constant array."""
    sum_of_squares = array_sum(values, f"(item - {mean}) * (item - {mean})")
    return (
        f"CASE WHEN {mean} IS NULL THEN NULL "
        f"WHEN array_min({values}) = array_max({values}) THEN 0D "
        f"ELSE sqrt({sum_of_squares} / size({values})) END"
    )


def finite_elements(values: str) -> str:
    """Filter null, NaN and infinite elements out of an array."""
    return f"filter({values}, item -> {is_finite('item')})"


def all_finite(values: str) -> str:
    """Check that the array is non-empty and contains only finite numbers."""
    return f"(size({values}) > 0 AND size({finite_elements(values)}) = size({values}))"


def collect_in_order(value: str, order: str) -> str:
    """Aggregate a group's values into an array sorted by ``order``. Intended for small groups."""
    return f"sort_array(collect_list(struct({order}, {value} AS listed))).listed"
