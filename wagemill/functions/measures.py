"""SQL expression builders for weighted means, rounding and currency formatting."""


def total_weight(value: str, weight: str, skip_missing: bool = False) -> str:
    """Sum the weights to get the denominator of a weighted mean.

    By default, rows with a null value are included to match the published views. This biases the mean
    downward where wages are suppressed. Set `skip_missing` to exclude those rows.
    """
    return (
        f"sum(if({value} IS NULL, NULL, {weight}))"
        if skip_missing
        else f"sum({weight})"
    )


def weighted_mean(value: str, weight: str, skip_missing: bool = False) -> str:
    """Compute sum(value * weight) / `total_weight`, or null if the total weight is zero."""
    return f"try_divide(sum({value} * {weight}), {total_weight(value, weight, skip_missing)})"


def rounded(value: str, places: int = 2) -> str:
    """Round to `places` decimal places, with ties rounded away from zero.

    Rounding to 8 places first absorbs floating-point error near ties, so the result does not depend on
    the order in which partitions were summed.
    """
    return f"round(round({value}, 8), {places})"


def ratio(value: str, benchmark: str) -> str:
    """Compute value / benchmark, or null if the benchmark is not positive."""
    return f"if({benchmark} > 0, try_divide({value}, {benchmark}), NULL)"


def dollars(value: str) -> str:
    """Format as whole dollars with thousands separators and half-even rounding, e.g. $120,450."""
    return f"concat('$', format_number({value}, 0))"
