"""Fact-to-lookup joins that handle large lookup tables and skewed join keys."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DateType,
    NumericType,
    StringType,
    StructType,
)

from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.runtime import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.pumpwatch.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

# A stream's keys cannot be counted in advance, so this setting gives every key the same number of salt buckets.
STREAM_SALT_BUCKETS_SETTING = "spark.pumpwatch.streamJoinPieces"
DEFAULT_STREAM_SALT_BUCKETS = 16

_SALT_TYPES = NumericType | DateType | StringType


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, and whether it is small enough to broadcast."""

    rows: DataFrame
    fits_broadcast: bool

    @classmethod
    def measure(cls, rows: DataFrame) -> "Lookup":
        """Materialize ``rows`` and estimate their size in bytes in the same pass."""
        return cls.measure_with(rows)[0]

    @classmethod
    def measure_with(cls, rows: DataFrame, **aggregates: str) -> tuple["Lookup", dict]:
        """Like ``measure``, but also evaluate the SQL ``aggregates`` in the same pass."""
        size_sql = f"coalesce(sum({_row_size_sql(rows.schema)}), 0)"
        materialized_df, metrics = materialize_with_metrics(
            rows, n_bytes=size_sql, **aggregates
        )
        return (
            cls(
                materialized_df,
                metrics["n_bytes"] <= _get_broadcast_threshold(rows.sparkSession),
            ),
            metrics,
        )

    def part(self, condition: str, *columns: str) -> "Lookup":
        """Filter and project this lookup. A subset is no larger, so ``fits_broadcast`` is reused."""
        return Lookup(
            self.rows.filter(condition).selectExpr(*columns), self.fits_broadcast
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    on: Sequence[str],
    how: str = "inner",
    count_keys: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup``; ``how`` is inner, left, left_semi or left_anti.

    A lookup within ``spark.pumpwatch.broadcastLimitBytes`` is broadcast to avoid shuffling the facts. A larger
    one uses a salted shuffle join that spreads each hot key across tasks according to its frequency.
    Counting the keys evaluates the facts twice, unless ``count_keys`` provides a cheaper source of the keys and their
    ``n_rows``. Its counts may be approximate: they only affect load balancing, never the result.
    """
    if not isinstance(lookup, Lookup):
        lookup = Lookup.measure(lookup)
    if lookup.fits_broadcast:
        return facts.join(F.broadcast(lookup.rows), list(on), how)
    key_counts = (
        materialize(count_keys()) if count_keys and not facts.isStreaming else None
    )
    return salted_join(
        facts, lookup.rows.filter(all_not_null(*on)), on, how, key_counts
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join that spreads a hot key's facts across salt buckets and replicates its lookup rows to each.

    ``key_counts`` holds the join keys and their ``n_rows`` in ``facts``. It is read eagerly, and computed if omitted.
    The salt is a hash of the row's values and input partition ID. The values spread a key concentrated in one
    partition, the partition ID spreads duplicate rows, and both are stable across task retries.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if facts.isStreaming:
        num_buckets_sql = facts.sparkSession.conf.get(
            STREAM_SALT_BUCKETS_SETTING, str(DEFAULT_STREAM_SALT_BUCKETS)
        )
    else:
        if key_counts is None:
            key_counts = materialize(
                facts.groupBy(*on).agg(*aliased_exprs(n_rows="count(*)"))
            )
        num_buckets_sql = _salt_count_sql(key_counts, on, num_partitions)
    if num_buckets_sql == "1":
        return facts.join(lookup.hint("merge"), list(on), how)
    hash_cols = [
        f"`{field.name}`"
        for field in facts.schema
        if isinstance(field.dataType, _SALT_TYPES)
    ]
    facts = facts.withColumn(
        "_salt",
        F.pmod(F.hash(F.spark_partition_id(), *hash_cols), F.expr(num_buckets_sql)),
    )
    lookup = lookup.withColumn("_pieces", F.expr(num_buckets_sql)).selectExpr(
        "*", "explode(sequence(0, _pieces - 1)) AS _salt"
    )
    if facts.isStreaming:
        # Without a repartition, a stateful stream's join is limited to its number of state partitions.
        facts, lookup = (
            df.repartition(num_partitions, *on, "_salt") for df in (facts, lookup)
        )
    return facts.join(lookup.drop("_pieces").hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality on the join keys. Intended for inputs with few rows per key."""
    join_key = F.struct(*on)
    return (
        left.withColumn("_key", join_key)
        .join(right.withColumn("_key", join_key).drop(*on), "_key", how)
        .drop("_key")
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _row_size_sql(schema: StructType) -> str:
    """Build SQL that estimates a row's size in a hash table: a fixed overhead per field plus variable-length data."""
    terms = [f"{16 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"2 * coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return " + ".join(terms)


def _salt_count_sql(counts: DataFrame, on: Sequence[str], num_partitions: int) -> str:
    """Build SQL for a key's salt bucket count: the power of two that caps buckets at a quarter of an average partition.

    On average fewer than four keys per partition can need salting, so their hashes can be inlined in the expression.
    """
    hash_sql = f"xxhash64({', '.join(on)})"
    max_bucket_rows = (counts.agg(F.sum("n_rows")).first()[0] or 0) // (
        4 * num_partitions
    ) + 1
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, n_rows in (
        counts.filter(f"n_rows > {max_bucket_rows}")
        .selectExpr(hash_sql, "n_rows")
        .collect()
    ):
        hashes_by_bucket_count[
            1 << ((n_rows - 1) // max_bucket_rows).bit_length()
        ].append(f"{key_hash}L")
    cases = " ".join(
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {num_buckets}"
        for num_buckets, hashes in sorted(hashes_by_bucket_count.items())
    )
    return f"CASE {cases} ELSE 1 END" if cases else "1"
