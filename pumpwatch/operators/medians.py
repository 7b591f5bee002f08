"""Exact medians of prices, for groups of any size.

A median needs only each distinct price and its count. Prices have three decimal places, so this histogram
stays far smaller than a large group and can usually be sorted in one task. If there are too many distinct
prices, it is sorted in range buckets instead, each offset by the number of prices in the buckets below it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.operators.joins import lookup_join
from pumpwatch.runtime import materialize_with_metrics

MAX_PRICES_PER_TASK = 1_000_000

# DECIMAL(10, 3) spans 200,000 buckets of this width, each with at most 100,000 distinct prices.
_BUCKET_WIDTH = 100

# The two middle values of a histogram with running totals; they are the same value if its count is odd.
_MIDDLE_VALUES = (
    "min(IF(2 * reached >= total, value, NULL))",
    "min(IF(2 * reached > total, value, NULL))",
)


@dataclass(frozen=True)
class Histogram:
    """Per-group price histogram. ``counts`` has one row per group and ``value``, with its frequency in ``weight``."""

    counts: DataFrame
    keys: Sequence[str]
    fits_task: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], price: str, **aggregates: str
    ) -> "Histogram":
        """Build a histogram from rows with non-null keys and price, with any extra SQL ``aggregates`` per price."""
        grouped = rows.filter(all_not_null(*keys, price)).groupBy(
            *keys, *aliased_exprs(value=price)
        )
        counts_df, metrics = materialize_with_metrics(
            grouped.agg(*aliased_exprs(weight="count(*)", **aggregates)),
            n_prices="approx_count_distinct(value)",
        )
        return cls(counts_df, keys, metrics["n_prices"] <= MAX_PRICES_PER_TASK)

    def median(self, **aggregates: str) -> DataFrame:
        """Compute each group's ``median`` (mean of the middle two for an even count) and any SQL ``aggregates``."""
        median_sql = f"({' + '.join(_MIDDLE_VALUES)}) * 0.5"
        return (
            self._with_running_totals()
            .groupBy(*self.keys)
            .agg(*aliased_exprs(median=median_sql, **aggregates))
        )

    def distances(self) -> "Histogram":
        """Return the histogram of absolute deviations from each group's median, which is kept as ``centre``."""
        if self.fits_task:
            middle_sum_sql = " + ".join(
                f"{value} OVER (PARTITION BY {', '.join(self.keys)})"
                for value in _MIDDLE_VALUES
            )
            with_median_df = self._with_running_totals().selectExpr(
                "*", f"({middle_sum_sql}) * 0.5 AS median"
            )
        else:
            with_median_df = lookup_join(self.counts, self.median(), self.keys)
        counts_df = with_median_df.selectExpr(
            *self.keys, "median AS centre", "abs(value - median) AS value", "weight"
        )
        return replace(self, counts=counts_df)

    def _with_running_totals(self) -> DataFrame:
        """Add ``reached``, the cumulative weight up to and including each value, and the group's ``total``."""
        if self.fits_task:
            return self.counts.selectExpr("*", *_running_totals_sql(self.keys, "value"))
        bucket_keys = [*self.keys, "band"]
        bucketed_df = self.counts.selectExpr(
            "*", f"floor(value / {_BUCKET_WIDTH}) AS band"
        )
        offsets_df = (
            bucketed_df.groupBy(*bucket_keys)
            .agg(*aliased_exprs(weight="sum(weight)"))
            .selectExpr("*", *_running_totals_sql(self.keys, "band"))
            .selectExpr(*bucket_keys, "reached - weight AS below", "total")
        )
        bucket_running_total_sql, _ = _running_totals_sql(bucket_keys, "value")
        return bucketed_df.join(offsets_df, bucket_keys).selectExpr(
            "*", f"below + {bucket_running_total_sql}"
        )


def _running_totals_sql(keys: Sequence[str], order_by: str) -> tuple[str, str]:
    sql_prefix = f"sum(weight) OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        f"{sql_prefix} CURRENT ROW) AS reached",
        f"{sql_prefix} UNBOUNDED FOLLOWING) AS total",
    )
