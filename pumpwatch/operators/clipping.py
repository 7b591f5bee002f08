"""Iterative sigma clipping, exact for groups of any size.

The prices remaining in a group after clipping always form an interval, so the next step needs only the group's
sums and its two tails. In each pass, Spark aggregates the sums and collects a fixed number of prices from each
tail, then a task runs as many steps as those values allow. A group needs another pass only if it exhausts a
collected tail. Prices are scaled to integer thousandths, so a price exactly on the clipping bound is kept.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.operators.anomalies import PRODUCT_WEEK_KEY
from pumpwatch.operators.groups import top_k_per_group
from pumpwatch.operators.joins import Lookup, lookup_join
from pumpwatch.operators.medians import Histogram
from pumpwatch.operators.staging import PRICE_KEY
from pumpwatch.runtime import materialize

# Each step removes the prices in [lowest, highest] that fall outside [kept_from, kept_to].
_STEPS_SCHEMA = """ARRAY<STRUCT<round_no: INT, mean: DOUBLE, deviation: DOUBLE, lowest: BIGINT, highest: BIGINT,
                         kept_from: BIGINT, kept_to: BIGINT, used_up_an_end: BOOLEAN>>"""


def clipped_anomalies(
    current_prices: DataFrame, n_sigma: float = 3, end_prices: int = 100
) -> DataFrame:
    """Sigma-clip each product and week until convergence, and return the removed prices.

    ``end_prices`` is the number of distinct prices collected per tail in each pass; it affects performance only.
    """
    prices = materialize(
        current_prices.selectExpr(
            *PRICE_KEY,
            "preco_medio_revenda",
            "bigint(preco_medio_revenda * 1000) AS value",
        )
    )
    counts = Histogram.of(prices, PRODUCT_WEEK_KEY, "value").counts
    remaining = counts.selectExpr("*", "0 AS steps_taken")
    pass_results = []
    while True:
        pass_result, metrics = Lookup.measure_with(
            _run_clipping_pass(remaining, n_sigma, end_prices),
            n_unfinished="count_if(last_step.used_up_an_end)",
        )
        pass_results.append(pass_result.rows)
        if metrics["n_unfinished"] == 0:
            break
        pending_groups = pass_result.part(
            "last_step.used_up_an_end", *PRODUCT_WEEK_KEY, "last_step"
        )
        remaining = (
            lookup_join(counts, pending_groups, PRODUCT_WEEK_KEY)
            .where("value BETWEEN last_step.kept_from AND last_step.kept_to")
            .selectExpr(*counts.columns, "last_step.round_no AS steps_taken")
        )
    return (
        lookup_join(prices, reduce(DataFrame.union, pass_results), PRODUCT_WEEK_KEY)
        .where("value NOT BETWEEN last_step.kept_from AND last_step.kept_to")
        .selectExpr(*prices.columns, "inline(steps)")
        .where(
            "value BETWEEN lowest AND highest AND value NOT BETWEEN kept_from AND kept_to"
        )
        .selectExpr(
            *PRICE_KEY,
            "preco_medio_revenda",
            "round_no",
            "(value - mean) / deviation AS z_score",
        )
    )


def _run_clipping_pass(counts: DataFrame, n_sigma: float, end_prices: int) -> DataFrame:
    """Run one clipping pass and return the groups that have outliers, with their ``steps`` and ``last_step``."""
    counts_by_side = counts.selectExpr("*", "explode(array(1, -1)) AS side")
    tails = (
        top_k_per_group(
            counts_by_side, [*PRODUCT_WEEK_KEY, "side"], "side * value", end_prices
        )
        .groupBy(*PRODUCT_WEEK_KEY)
        .agg(
            *aliased_exprs(
                low="collect_list(array(value, weight)) FILTER (WHERE side = 1)",
                high="collect_list(array(value, weight)) FILTER (WHERE side = -1)",
            )
        )
    )
    decimal_value = "CAST(value AS DECIMAL(10, 0))"
    sums = counts.groupBy(*PRODUCT_WEEK_KEY, "steps_taken").agg(
        *aliased_exprs(
            n="sum(weight)",
            total=f"sum({decimal_value} * weight)",
            squares=f"sum({decimal_value} * {decimal_value} * weight)",
        )
    )
    steps_type = DataType.fromDDL(_STEPS_SCHEMA)

    def clip_groups(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(_iter_clipping_steps(group, n_sigma))
                for group in groups.to_pylist()
            ],
            to_arrow_type(steps_type),
        )

    steps = F.arrow_udf(clip_groups, steps_type)(
        F.struct("steps_taken", "n", "total", "squares", "low", "high")
    )
    group_steps = sums.join(tails, list(PRODUCT_WEEK_KEY)).select(
        *PRODUCT_WEEK_KEY, steps.alias("steps")
    )
    return group_steps.selectExpr("*", "explode(slice(steps, -1, 1)) AS last_step")


def _iter_clipping_steps(group: dict, n_sigma: float) -> Iterator[tuple]:
    n = group["n"]
    total = int(group["total"])
    sum_squares = int(group["squares"])
    round_no = group["steps_taken"]
    lower_tail = sorted(group["low"], reverse=True)
    upper_tail = sorted(group["high"])
    while lower_tail and upper_tail and n > 1:
        variance = Fraction(n * sum_squares - total**2, n * (n - 1))
        scaled_margin = math.isqrt(
            math.floor(variance * (n * Fraction(str(n_sigma))) ** 2)
        )
        lower_bound = math.ceil(Fraction(total - scaled_margin, n))
        upper_bound = (total + scaled_margin) // n
        extremes = (lower_tail[-1][0], upper_tail[-1][0])
        removed = []
        while lower_tail and lower_tail[-1][0] < lower_bound:
            removed.append(lower_tail.pop())
        while upper_tail and upper_tail[-1][0] > upper_bound:
            removed.append(upper_tail.pop())
        if not removed:
            return
        round_no += 1
        yield round_no, total / n, math.sqrt(
            variance
        ), *extremes, lower_bound, upper_bound, not (lower_tail and upper_tail)
        for value, weight in removed:
            n = n - weight
            total = total - weight * value
            sum_squares = sum_squares - weight * value**2
