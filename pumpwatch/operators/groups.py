"""Per-group selections that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.operators.joins import null_safe_join


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by the SQL ``order_by``, numbered from 1 in ``rank_no``.

    Spark applies the limit in every input partition before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group shuffles only ``k`` rows per partition.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_sql} AS rank_no").filter(f"rank_no <= {k}")


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, ordered by ``order_cols`` descending with nulls last."""
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order_cols)
    return top_k_per_group(df, keys, order_by, 1).drop("rank_no")


def top_k_with_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, **totals: str
) -> DataFrame:
    """Return ``top_k_per_group`` joined with the SQL aggregates ``totals``, computed over each whole group."""
    return null_safe_join(
        top_k_per_group(df, keys, order_by, k),
        df.groupBy(*keys).agg(*aliased_exprs(**totals)),
        keys,
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: str, block_sql: str, value_sql: str
) -> DataFrame:
    """Add ``previous``, the value of ``value_sql`` for the preceding row in the group.

    ``value_sql`` must be non-null and ``order_by`` must be unique within a group.

    A plain ``lag`` sorts a whole group in one task. To avoid that, ``lag`` first runs within blocks defined by
    ``block_sql``, a coarser form of the sort key such as its date. Only the first and last rows of each block
    then share a group-wide window partition.
    """
    partition_by = ", ".join(keys)
    block_window = f"OVER (PARTITION BY {partition_by}, _block ORDER BY {order_by})"
    lagged_df = df.selectExpr(
        "*", f"{block_sql} AS _block", f"{value_sql} AS _value"
    ).selectExpr(
        "*",
        f"lag(_value) {block_window} AS _before",
        f"lead(true) {block_window} AS _followed",
    )
    subpartition_sql = "IF(_before IS NULL OR _followed IS NULL, NULL, _block)"
    cross_block_lag_sql = f"lag(_value) OVER (PARTITION BY {partition_by}, {subpartition_sql} ORDER BY {order_by})"
    return lagged_df.select(
        *df.columns,
        *aliased_exprs(previous=f"coalesce(_before, {cross_block_lag_sql})"),
    )
