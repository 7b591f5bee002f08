"""Compaction of the small files that loads leave in bronze into fewer, larger files."""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row

from pumpwatch.functions.sql import row_hash
from pumpwatch.operators.joins import lookup_join
from pumpwatch.runtime import run_concurrently
from pumpwatch.sources.bronze import BronzeFile, BronzeStore
from pumpwatch.sources.lake import Lake
from pumpwatch.sources.tables import PARTITION_COLUMNS, string_schema

SMALL_FILE_BYTES = 64 * 1024 * 1024

# Target file size as a multiple of the small-file threshold, leaving headroom in case compression improves.
_HEADROOM_FACTOR = 4
_PARTITION_SCHEMA = string_schema(*PARTITION_COLUMNS)


class CompactionError(RuntimeError):
    """Raised when the compacted copy does not contain the same rows as the original."""


def compact_bronze(lake: Lake, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Merge small files until no partition has more than one. Return ``files_before`` and ``files_after`` for each.

    Files are selected from the listing, so large files and already compact partitions are never read. Each copy is
    verified before it is published, and the original files are left unchanged. Loads may run concurrently.
    """
    store, file_counts = lake.bronze_store, []
    initial_names = {file.name for file in store.files({"compactions": []})}
    # Small files are mostly Parquet footer, so a partition may shrink more than planned and need a second pass.
    while True:
        manifest = store.manifest()
        stored_files = [
            file
            for file in store.files(manifest)
            if file.compaction or file.name in initial_names
        ]
        replaced_names = {file.name for file in stored_files} & set(
            manifest["replaced"]
        )
        active_files = [
            file for file in stored_files if file.name not in replaced_names
        ]
        file_counts.append(Counter(file.partition for file in active_files))
        small_files = [file for file in active_files if file.n_bytes < small_file_bytes]
        small_file_counts = Counter(file.partition for file in small_files)
        if not (
            files_to_compact := [
                file for file in small_files if small_file_counts[file.partition] > 1
            ]
        ):
            break
        new_compactions = _compact_files(store, files_to_compact, small_file_bytes)
        replaced_names |= {file.name for file in files_to_compact}
        active_compactions = {
            file.compaction
            for file in active_files
            if file.compaction and file.name not in replaced_names
        }
        store.publish(manifest, active_compactions | new_compactions, replaced_names)
    report = [
        (*partition, n_files, file_counts[-1][partition])
        for partition, n_files in file_counts[0].items()
    ]
    return lake.spark.createDataFrame(
        report, f"{_PARTITION_SCHEMA}, files_before BIGINT, files_after BIGINT"
    )


def _compact_files(
    store: BronzeStore, files: Sequence[BronzeFile], small_file_bytes: int
) -> set[str]:
    """Compact the files within each partition and return the names of the new compactions.

    Rows are many times larger in a shuffle than in Parquet, so a large partition is split into groups of whole
    files, each coalesced by a single task. Only partitions that will still be one small file share a shuffle.
    """
    files_by_partition, files_to_shuffle, jobs = defaultdict(list), [], []
    for file in sorted(files, key=lambda file: file.n_bytes):
        files_by_partition[file.partition].append(file)
    for partition_files in files_by_partition.values():
        if (
            n_bytes := sum(file.n_bytes for file in partition_files)
        ) < small_file_bytes:
            files_to_shuffle += partition_files
        else:
            n_groups = max(1, n_bytes // (small_file_bytes * _HEADROOM_FACTOR))
            groups = (partition_files[offset::n_groups] for offset in range(n_groups))
            jobs += [
                partial(
                    _write_verified_copy, store, group, lambda rows: rows.coalesce(1)
                )
                for group in groups
            ]
    if files_to_shuffle:
        jobs.append(
            partial(
                _write_verified_copy,
                store,
                files_to_shuffle,
                lambda rows: _repartition_by_size(
                    rows, files_to_shuffle, small_file_bytes
                ),
            )
        )
    job_batches = batched(jobs, store.spark.sparkContext.defaultParallelism)
    return {
        name for batch in job_batches for name in run_concurrently(store.spark, *batch)
    }


def _repartition_by_size(
    rows: DataFrame, files: Sequence[BronzeFile], max_task_bytes: int
) -> DataFrame:
    """Bin-pack whole table partitions into tasks, combining them only up to ``max_task_bytes`` of on-disk size."""
    spark = rows.sparkSession
    partition_sizes = Counter()
    for file in files:
        partition_sizes[file.partition] += file.n_bytes
    capacity = min(
        max_task_bytes, partition_sizes.total() // spark.sparkContext.defaultParallelism
    )
    assignments, task_id, remaining_bytes = [], -1, -1
    for partition, n_bytes in partition_sizes.most_common():
        if n_bytes > remaining_bytes:
            task_id, remaining_bytes = task_id + 1, capacity
        remaining_bytes -= n_bytes
        assignments.append((*partition, task_id))
    assigned_rows = lookup_join(
        rows,
        spark.createDataFrame(assignments, f"{_PARTITION_SCHEMA}, task INT"),
        PARTITION_COLUMNS,
    )
    return assigned_rows.repartitionById(task_id + 1, "task").select(*rows.columns)


def _write_verified_copy(
    store: BronzeStore,
    files: Sequence[BronzeFile],
    arrange: Callable[[DataFrame], DataFrame],
) -> str:
    """Write a copy of the files' rows repartitioned by ``arrange``, verify it, and return its name."""
    rows = store.read(only=[file.name for file in files])
    name, compacted = store.write_compaction(arrange(rows))
    expected, actual = run_concurrently(
        store.spark,
        lambda: _count_and_checksum(rows),
        lambda: _count_and_checksum(compacted),
    )
    if expected != actual:
        raise CompactionError(
            f"{store.compaction_path(name)} differs from the original and was not published."
        )
    return name


def _count_and_checksum(rows: DataFrame) -> Row:
    """Return the row count and an order-independent checksum."""
    return rows.selectExpr(
        "count(*)", f"sum(CAST({row_hash(rows.columns)} AS DECIMAL(28, 0)))"
    ).first()
