"""Means and deviations from exact, mergeable sums.

Decimal sums do not depend on row order or partitioning, give a deviation of exactly 0 for equal prices,
and can be added up across batches, which lets batch, incremental and streaming jobs share one formula.
"""

MEAN = "CAST(try_divide(price_sum, n_prices) AS DOUBLE)"

# n times the sum of squared differences from the mean, still exact.
VARIANCE_NUMERATOR = "(n_prices * square_sum - price_sum * price_sum)"

SAMPLE_STDDEV = f"IF(n_prices > 1, sqrt(CAST({VARIANCE_NUMERATOR} AS DOUBLE) / n_prices / (n_prices - 1)), NULL)"


def moments(price: str) -> dict[str, str]:
    """The aggregates that ``MEAN`` and ``SAMPLE_DEVIATION`` read. Null prices are ignored."""
    return _moment_aggregates(f"count({price})", price, f"{price} * {price}")


def weighted_moments(price: str, count: str) -> dict[str, str]:
    """``moments`` over a histogram, whose rows stand for ``count`` prices each."""
    return _moment_aggregates(
        f"sum({count})", f"{price} * {count}", f"{price} * {price} * {count}"
    )


def merged_moments() -> dict[str, str]:
    """The aggregates that add up rows which already hold ``moments``."""
    return _moment_aggregates("sum(n_prices)", "price_sum", "square_sum")


def round_half_away(value: str, places: int) -> str:
    """Round a double, ties away from zero, without the detour through text that ``round`` takes."""
    scale = f"{10**places}D"
    return f"(CAST(({value}) * {scale} + signum({value}) / 2 AS BIGINT) / {scale})"


def exceeds_percent(part: str, whole: str, percent: float) -> str:
    """True if ``part`` is strictly more than ``percent`` of ``whole``, compared exactly."""
    return f"({part}) * 100 > ({whole}) * {percent}"


def _moment_aggregates(count: str, total: str, square: str) -> dict[str, str]:
    return {
        "n_prices": count,
        "price_sum": f"CAST(sum({total}) AS DECIMAL(24, 3))",
        "square_sum": f"CAST(sum({square}) AS DECIMAL(38, 6))",
    }
