"""Exact-size random sampling that is deterministic for a given seed and input, regardless of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import aliased_exprs, row_hash
from pumpwatch.operators.groups import top_k_per_group
from pumpwatch.operators.joins import lookup_join, null_safe_join
from pumpwatch.runtime import materialize, materialize_step

# Each stratum has N hash buckets per sampled row, and about 1 in N of its rows remains a candidate after pruning.
_BUCKETS_PER_DRAW = 64


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows from each stratum without replacement, adding its row count as ``stratum_rows``.

    Each row gets an exponential arrival time derived from its hash, and the earliest are selected. Duplicate rows
    share a hash, so they are counted and handled together: the wait for the next copy is an exponential variate
    divided by the number of copies remaining, and only the first ``size`` copies can be selected.

    Counting duplicates across all rows would hold them all in memory, so rows that cannot be selected are pruned first.
    """
    variate_template = f"-ln((shiftrightunsigned(xxhash64({seed}, _hash, {{0}}), 11) + 0.5D) / {2**53})"
    wait_time_sql = f"{variate_template} / (_copies - {{0}})".format
    arrival_time_sql = f"IF(_copy = 0, {wait_time_sql(0)}, aggregate(sequence(0, _copy), 0D, (elapsed, i) -> elapsed + {wait_time_sql('i')}))"
    non_strata_cols = [column for column in rows.columns if column not in strata]
    hashed_df = (
        materialize_step(rows.select(*non_strata_cols, *strata))
        .selectExpr("*", f"{row_hash(rows.columns)} AS _hash")
        .selectExpr(
            "*",
            f"pmod(_hash, {_BUCKETS_PER_DRAW * max(size, 1)}) AS _bucket",
            f"{variate_template.format(0)} AS _draw",
        )
    )
    buckets_df = materialize(
        hashed_df.groupBy(*strata, "_bucket").agg(
            *aliased_exprs(_n_rows="count(*)", _draw="min(_draw)")
        )
    )
    candidates_df = (
        _contenders(hashed_df, buckets_df, strata, size)
        .groupBy(*rows.columns, "_hash")
        .agg(*aliased_exprs(_copies="count(*)"))
        .selectExpr(
            "*", f"explode(sequence(0, int(least(_copies, {size})) - 1)) AS _copy"
        )
        .selectExpr("*", f"{arrival_time_sql} AS _arrival")
    )
    stratum_counts_df = buckets_df.groupBy(*strata).agg(
        *aliased_exprs(stratum_rows="sum(_n_rows)")
    )
    sampled_df = null_safe_join(
        top_k_per_group(candidates_df, strata, "_arrival, _hash", size),
        stratum_counts_df,
        strata,
    )
    return sampled_df.select(*rows.columns, "stratum_rows")


def _contenders(
    hashed: DataFrame, buckets: DataFrame, strata: Sequence[str], size: int
) -> DataFrame:
    """Return the candidate rows, including all their duplicates. Rows that belong in the sample are never pruned.

    A row's arrival time is at most its ``_draw``, so the ``size``-th smallest bucket ``_draw`` is a safe cutoff for
    the stratum. The lower bound on a row's arrival time assumes every row in its bucket is a duplicate of it.
    """
    stratum_window = f"PARTITION BY {', '.join(strata)} ORDER BY _draw"
    cutoff_sql = f"nth_value(_draw, {max(size, 1)}) OVER ({stratum_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    join_key_sql = f"struct({', '.join(strata)}, _bucket) AS _cell"
    bounds_df = buckets.selectExpr(join_key_sql, "_n_rows", f"{cutoff_sql} AS _full")
    joined_df = lookup_join(hashed.selectExpr("*", join_key_sql), bounds_df, ["_cell"])
    return joined_df.filter("_full IS NULL OR _draw / _n_rows <= _full")
