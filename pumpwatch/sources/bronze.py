"""The bronze price store: data files appended by loads, and compacted files that replace some of them.

A manifest lists the published compactions and the files they replaced. Loads never modify it, and it tracks individual
files, so data loaded during a compaction stays visible.
"""

import uuid
from collections.abc import Collection
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.functions.sql import quote_all
from pumpwatch.runtime import unsorted_writes
from pumpwatch.sources.files import Folder, VersionLog
from pumpwatch.sources.published import empty_frame
from pumpwatch.sources.tables import (
    LINEAGE_COLUMNS,
    PARTITION_COLUMNS,
    STATION_COLUMNS,
    SURVEY_COLUMNS,
    WHOLESALE_COLUMNS,
    string_schema,
)

# Bronze has a fixed schema, so reads need no Parquet schema merging. Other columns are stored in _extra_cells.
CELL_COLUMNS = tuple(
    dict.fromkeys(SURVEY_COLUMNS + STATION_COLUMNS + WHOLESALE_COLUMNS)
)
BRONZE_SCHEMA = (
    f"{string_schema(*CELL_COLUMNS, *LINEAGE_COLUMNS)}, _file_hash STRING, _row_no BIGINT, "
    f"_extra_cells ARRAY<STRUCT<name: STRING, value: STRING>>, {string_schema(*PARTITION_COLUMNS)}"
)

# A file is identified by its partition directories and file name. Spark uses filters on this to prune the file listing.
_FILE_NAME = "substring_index(_metadata.file_path, '/', -3)"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class BronzeFile(NamedTuple):
    """A data file, its partition values (``fonte``, ``ano_mes``), and the compaction that wrote it, if any."""

    name: str
    partition: tuple[str, ...]
    n_bytes: int
    compaction: str | None


class BronzeStore:
    """Bronze storage under ``root``. Loads append to ``path``, partitioned by feed and period."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/prices"
        self._compacted = f"{root}/compacted"
        self._manifests = VersionLog(spark, f"{root}/_manifests")

    def manifest(self) -> dict:
        """Return the published ``compactions`` and the names of the ``replaced`` files, which may be expired."""
        return {"compactions": [], "replaced": []} | self._manifests.current()

    def read(self, feed: str | None = None, only: Collection[str] = ()) -> DataFrame:
        """Read bronze rows, optionally restricted to one ``feed`` or to the files named in ``only``."""
        manifest = self.manifest()
        condition = (
            f"{_FILE_NAME} NOT IN ({quote_all(manifest['replaced'])})"
            if manifest["replaced"]
            else "true"
        )
        condition = f"{_FILE_NAME} IN ({quote_all(only)})" if only else condition
        paths_by_base = {
            self.path: [self.path],
            self._compacted: list(map(self.compaction_path, manifest["compactions"])),
        }
        suffix = f"/fonte={feed}" if feed else ""
        scans = (
            self._scan(base_path, [path + suffix for path in paths], condition)
            for base_path, paths in paths_by_base.items()
        )
        return reduce(DataFrame.union, scans)

    def files(self, manifest: dict) -> list[BronzeFile]:
        """List the data files for a manifest, including replaced files, without opening them."""
        data_files = []
        for compaction in (None, *manifest["compactions"]):
            root = self.compaction_path(compaction) if compaction else self.path
            feed_dirs = (
                name
                for name in Folder(self.spark, root).names()
                if name.startswith("fonte=")
            )
            for file in (
                file
                for feed_dir in feed_dirs
                for file in Folder(self.spark, f"{root}/{feed_dir}").files()
            ):
                *folders, name = file.path.split("/")[-3:]
                partition_values = tuple(
                    unquote(folder.partition("=")[2]).replace(_NULL_PARTITION_VALUE, "")
                    for folder in folders
                )
                if not name.startswith(("_", ".")):
                    data_files.append(
                        BronzeFile(
                            "/".join(file.url_path.split("/")[-3:]),
                            partition_values,
                            file.n_bytes,
                            compaction,
                        )
                    )
        return data_files

    def write_compaction(self, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write rows to a new, unpublished compaction and return its name and the stored rows."""
        path = self.compaction_path(name := f"c{uuid.uuid4().hex}")
        with unsorted_writes(rows.sparkSession):
            rows.write.partitionBy(*PARTITION_COLUMNS).parquet(path)
        return name, self._scan(path, [path], "true")

    def publish(
        self,
        base_manifest: dict,
        compactions: Collection[str],
        replaced: Collection[str],
    ) -> None:
        """Commit the next manifest version after ``base_manifest``. Fails if that version already exists."""
        self._manifests.commit(
            base_manifest, compactions=sorted(compactions), replaced=sorted(replaced)
        )

    def compaction_path(self, name: str) -> str:
        """Return the directory containing a compaction's files."""
        return f"{self._compacted}/compaction={name}"

    def _scan(self, base_path: str, paths: list[str], condition: str) -> DataFrame:
        """Read matching rows from the paths that exist, restoring empty partition values that were stored as null."""
        empty_df = empty_frame(self.spark, BRONZE_SCHEMA)
        if not (paths := [path for path in paths if Folder(self.spark, path).exists()]):
            return empty_df
        rows = (
            self.spark.read.schema(BRONZE_SCHEMA)
            .option("basePath", base_path)
            .parquet(*paths)
        )
        return (
            rows.filter(condition)
            .select(*empty_df.columns)
            .fillna("", list(PARTITION_COLUMNS))
        )
