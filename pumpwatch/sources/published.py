"""Versioned Parquet tables that are updated by atomic commits, never overwritten in place.

Spark's overwrite mode deletes the old files first, so a job that fails midway leaves no table. Here each
write goes to a new folder, and a small version manifest then lists the folders that make up the table.
Readers see either the old version or the new one, and a job's progress markers are committed with its data.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pumpwatch.functions.sql import quote
from pumpwatch.runtime import materialize_with_metrics, unsorted_writes
from pumpwatch.sources.files import Folder, VersionLog

PARTITION_BY_WEEK = "coalesce(string(data_inicial), 'undated')"
PARTITION_BY_MONTH = "coalesce(string(trunc(data_inicial, 'month')), 'undated')"

# The name of the only partition of an unpartitioned table.
_DEFAULT_PARTITION = "all"


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    row_type = f"STRUCT<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .filter("false")
    )


@dataclass
class PublishedTable:
    """A versioned table that supports one writer at a time.

    ``partition_by`` is a SQL expression for the partition name (letters, digits and hyphens). Writers set it
    to replace individual partitions; readers do not need it. If partition size does not grow with data
    volume, set ``small_partitions`` to write exactly one file per partition.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    small_partitions: bool = False

    def __post_init__(self):
        self._versions = VersionLog(self.spark, f"{self.path}/_versions")

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return bool(self._versions.current())

    def progress(self) -> dict:
        """Return the progress markers that writers have committed with their data."""
        return self._versions.current().get("progress", {})

    def last_written(self) -> list[str]:
        """Return the partitions written by the latest commit."""
        return self._versions.current().get("written", [])

    def folders(self) -> dict[str, list[str]]:
        """Return the current version's data folders by partition. Any other data folder may be expired."""
        partitions = self._versions.current().get("partitions", {})
        return {
            name: [f"{self.path}/{folder}" for folder in folders]
            for name, folders in partitions.items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions."""
        manifest = self._versions.current()
        if not manifest:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        return self._read(manifest, partitions)

    def rebuild(
        self,
        rows: DataFrame,
        partition_columns: Sequence[str] = (),
        file_format: str = "parquet",
        inspect: Callable[[DataFrame], object] | None = None,
    ) -> DataFrame:
        """Publish ``rows`` to a full-refresh-only table, and return them as read back from storage.

        The output is partitioned by ``partition_columns``, so that filters on them benefit from partition pruning.
        ``inspect`` is called on the staged rows before the commit; if it raises, they are not published.
        """
        manifest = self._versions.current()
        folder = f"data-{uuid.uuid4().hex}"
        writer = (
            rows.write.format(file_format)
            .option("ignoreNullFields", False)
            .partitionBy(*partition_columns)
        )
        with unsorted_writes(rows.sparkSession):
            writer.save(f"{self.path}/{folder}")
        changes = {
            "schema": json.loads(rows.schema.json()),
            "partitions": {_DEFAULT_PARTITION: [folder]},
            "format": file_format,
        }
        staged_df = self._read(changes)
        if inspect:
            inspect(staged_df)
        self._versions.commit(manifest, **changes)
        return staged_df

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, **progress
    ) -> None:
        """Replace the whole table, or only the given partitions, with ``rows``. Partitions may end up empty.

        Rows that belong to other partitions are appended to them.
        """
        manifest = self._versions.current()
        existing = manifest.get("partitions", {})
        partition_folders = (
            {}
            if partitions is None
            else {name: existing[name] for name in existing.keys() - set(partitions)}
        )
        written_folders = self._write(rows)
        for name, folder in written_folders.items():
            partition_folders[name] = [*partition_folders.get(name, []), folder]
        self._versions.commit(
            manifest,
            schema=json.loads(rows.schema.json()),
            partitions=dict(sorted(partition_folders.items())),
            written=list(written_folders),
            progress={**manifest.get("progress", {}), **progress},
        )

    def append(self, rows: DataFrame, **progress) -> None:
        """Append ``rows`` to the table."""
        self.replace(rows, partitions=(), **progress)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the partitions affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        updates_df, metrics = materialize_with_metrics(
            updates_df,
            touched=f"collect_set({self.partition_by or quote(_DEFAULT_PARTITION)})",
        )
        existing_df = (
            self.read(metrics["touched"])
            if self.exists()
            else updates_df.filter("false")
        )
        self.replace(merge_fn(existing_df, updates_df), metrics["touched"])

    def _read(
        self, manifest: dict, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        partition_folders = manifest["partitions"]
        selected_partitions = partition_folders if partitions is None else partitions
        paths = [
            f"{self.path}/{folder}"
            for name in selected_partitions
            for folder in partition_folders.get(name, [])
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.load(
            paths, manifest.get("format", "parquet"), schema
        ).select(*schema.names)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        folder = f"data-{uuid.uuid4().hex}"
        if self.partition_by is None:
            rows.write.parquet(f"{self.path}/{folder}")
            return {_DEFAULT_PARTITION: folder}
        partitioned_df = rows.withColumn("part", F.expr(self.partition_by))
        if self.small_partitions:
            partitioned_df = partitioned_df.repartition(
                self.spark.sparkContext.defaultParallelism, "part"
            )
        else:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        with unsorted_writes(partitioned_df.sparkSession):
            partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        entry_names = Folder(self.spark, f"{self.path}/{folder}").names()
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in entry_names
            if name.startswith("part=")
        }
