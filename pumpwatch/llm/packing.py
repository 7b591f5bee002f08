"""Bin-pack document pieces into training sequences: pair large pieces, then place the rest by best-fit decreasing.

Pieces of equal length are interchangeable, so the packing is planned from a length histogram, whose size depends only
on the capacity. Spark then ranks the pieces within each length and joins them to their slots. The number of sequences
matches that of a single global pass over all pieces, regardless of how the data is partitioned.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.llm.workspace import Workspace


class Slots(NamedTuple):
    """Slots for ``n_pieces`` pieces of one length, ``per_sequence`` in each sequence starting at ``first_sequence``."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows that have a ``length`` between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously. Every row gets a slot, including duplicate rows and rows
    with nulls in other columns. Slot order among rows of equal length is undefined. Existing columns with the output
    names are overwritten. Empty input returns an empty result, and an out-of-range length raises ``ValueError``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    with Workspace(spark, "packing") as workspace:
        salted_df = pieces.selectExpr(
            "struct(*) AS row",
            "length",
            "xxhash64(monotonically_increasing_id()) AS salt",
        )
        salted_df = workspace.keep(workspace.store(salted_df))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(salted_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every length must be between 1 and {capacity}.")

    slots = _create_broadcast_table(
        spark, plan_slots(histogram, capacity), Slots._fields
    )
    joined_df = (
        _rank_within_length(salted_df, histogram)
        .join(slots, "length")
        .withColumn("nth", F.expr("rank - first_rank"))
    )
    return joined_df.filter("nth >= 0 AND nth < n_pieces").selectExpr(
        "row.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        *aliased_exprs(parts="sort_array(collect_list(struct(offset, doc_id, ids)))")
    )
    ids_expr = "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))"
    return grouped_df.select(
        "sequence_id",
        *aliased_exprs(ids=ids_expr, doc_ids="parts.doc_id", offsets="parts.offset"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Allocate slots for ``histogram[length]`` pieces of each length.

    A sequence holds at most two pieces longer than a third of the capacity. Pairing the longest with the longest that
    still fits gives a maximum matching. The remaining pieces are placed by best-fit decreasing.
    """
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        for other_length in large_lengths:
            if length + other_length <= capacity:
                remaining = plan.left[length]
                plan.open(
                    (
                        min(remaining, plan.left[other_length])
                        if other_length != length
                        else remaining // 2
                    ),
                    length,
                    other_length,
                )
        plan.open(plan.left[length], length)
    for length in lengths[len(large_lengths) :]:
        while plan.left[length]:
            plan.best_fit(length)
    return plan.slots


class _PackingPlan:
    """Mutable bin-packing state. Sequences with the same layout have consecutive ids and are tracked as one run."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.slots: list[Slots] = []
        self.left = Counter(histogram)
        self._histogram = histogram
        self._capacity = capacity
        self._n_sequences = 0
        self._runs_by_gap: list[tuple[int, int, int]] = []

    def open(self, count: int, *lengths: int) -> None:
        """Start ``count`` sequences that each hold one piece of every given length."""
        if count:
            free_space = self._capacity
            for length in lengths:
                free_space = self._fill(
                    free_space, self._n_sequences, count, length, per_sequence=1
                )
            insort(self._runs_by_gap, (free_space, self._n_sequences, count))
            self._n_sequences += count

    def best_fit(self, length: int) -> None:
        """Place pieces in the run with the least free space that fits. A sequence remains the best fit until full."""
        if not self._runs_by_gap or self._runs_by_gap[-1][0] < length:
            self.open(-(-self.left[length] // (self._capacity // length)))
        free_space, first_sequence, count = self._runs_by_gap.pop(
            bisect_left(self._runs_by_gap, (length,))
        )
        per_sequence = min(free_space // length, self.left[length])
        n_used = min(count, self.left[length] // per_sequence)
        insort(
            self._runs_by_gap,
            (
                self._fill(free_space, first_sequence, n_used, length, per_sequence),
                first_sequence,
                n_used,
            ),
        )
        if n_used < count:
            insort(
                self._runs_by_gap, (free_space, first_sequence + n_used, count - n_used)
            )

    def _fill(
        self,
        free_space: int,
        first_sequence: int,
        count: int,
        length: int,
        per_sequence: int,
    ) -> int:
        n_placed = self._histogram[length] - self.left[length]
        self.slots.append(
            Slots(
                length,
                n_placed,
                count * per_sequence,
                first_sequence,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self.left[length] -= count * per_sequence
        return free_space - per_sequence * length


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based rank within each length, salting skewed lengths into partitions with cumulative offsets.

    There is at most one partition per length plus four per task, so the offsets are safe to broadcast.
    The materialized salt is unique, so ranks are deterministic across task retries.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_size = sum(histogram.values()) // (4 * shuffle_partitions) + 1
    partitions_per_length = [
        (length, -(-count // partition_size)) for length, count in histogram.items()
    ]
    df = df.join(
        _create_broadcast_table(
            df.sparkSession, partitions_per_length, ("length", "n_parts")
        ),
        "length",
    )
    df = df.selectExpr("row", "length", "salt", "pmod(salt, n_parts) AS part")
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS before"
    )
    offsets_df = (
        df.groupBy("length", "part").count().selectExpr("length", "part", offset_expr)
    )
    numbered_df = df.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("length", "part").orderBy("salt")),
    )
    return numbered_df.join(F.broadcast(offsets_df), ["length", "part"]).withColumn(
        "rank", F.expr("before + number - 1")
    )


def _create_broadcast_table(
    spark: SparkSession, rows: list[tuple], column_names: tuple[str, ...]
) -> DataFrame:
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))
