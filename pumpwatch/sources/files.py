"""File operations for the lake, on any file system that Spark is configured for."""

import json
import os
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class StoredFile(NamedTuple):
    """File metadata: the Hadoop ``path``, percent-encoded ``url_path``, size and modification time."""

    path: str
    url_path: str
    n_bytes: int
    modified_millis: int


def read_listed_files(spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
    """Read exactly the given files with Spark's ``binaryFile`` source, opening each in place on the executors.

    Spark skips hidden files during listing, even if their paths are explicit, so the scan is built manually here.
    Unlike a Python reader, this supports every storage backend that Spark does, with the session's credentials.
    """
    jvm, session = spark._jvm, spark._jsparkSession
    sql = jvm.org.apache.spark.sql
    to_seq = jvm.PythonUtils.toSeq
    sources = sql.execution.datasources
    to_spark_path = jvm.org.apache.spark.paths.SparkPath.fromPathString
    empty_seq = to_seq([])
    empty_map = jvm.PythonUtils.toScalaMap({})
    empty_hosts = sql.types.StructType().fieldNames()
    partitioned_file = sources.PartitionedFile
    empty_row = sql.catalyst.InternalRow.empty()
    splits = [
        partitioned_file(
            empty_row,
            to_spark_path(path),
            0,
            n_bytes,
            empty_hosts,
            modified_millis,
            n_bytes,
            empty_map,
        )
        for path, _, n_bytes, modified_millis in files
    ]
    sql_conf = session.sessionState().conf()
    total_bytes = (
        sum(file.n_bytes for file in files)
        + len(files) * sql_conf.filesOpenCostInBytes()
    )
    max_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(),
        total_bytes // spark.sparkContext.defaultParallelism,
    )
    partitions = sources.FilePartition.getFilePartitions(
        session, to_seq(splits), max_split_bytes
    )

    file_format = sources.binaryfile.BinaryFileFormat()
    hadoop_conf = session.sessionState().newHadoopConf()
    schema = sources.binaryfile.BinaryFileFormat.schema()
    options = sql.catalyst.FileSourceOptions(empty_map)
    reader = file_format.buildReaderWithPartitionValues(
        session,
        schema,
        sql.types.StructType(),
        schema,
        empty_seq,
        empty_map,
        hadoop_conf,
    )
    scan_rdd = sources.FileScanRDD(
        session, reader, partitions, schema, empty_seq, empty_map, options
    )
    return DataFrame(session.internalCreateDataFrame(scan_rdd, schema, False), spark)


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet, and nothing in it is ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._jvm = path, spark._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, which does not depend on a job's working directory."""
        return self._file_system.makeQualified(self._entry("")).toString()

    def lists_every_name(self) -> bool:
        """Return False on a local disk if the JVM's locale is not UTF-8, as listings then omit accented names."""
        encoding = self._jvm.System.getProperty("sun.jnu.encoding")
        return (
            self._file_system.getUri().getScheme() != "file"
            or os.name == "nt"
            or encoding == "UTF-8"
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the entry ``name`` in it, exists."""
        return self._file_system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._entry(""))
        )

    def files(self) -> list[StoredFile]:
        """List all files recursively, regardless of name or size. If the path is a file, list only that file."""
        files, pending_dirs = [], [self._entry("")]
        while pending_dirs:
            for status in self._file_system.listStatus(pending_dirs.pop()):
                path = status.getPath()
                if status.isDirectory():
                    pending_dirs.append(path)
                else:
                    paths = path.toString(), path.toUri().getRawPath()
                    files.append(
                        StoredFile(
                            *paths, status.getLen(), status.getModificationTime()
                        )
                    )
        return sorted(files)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry so that it appears at the target atomically. Fails if the target already exists."""
        target = self._entry(new_name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._entry(name), target
        ):
            raise FileExistsError(
                f"Could not create {self.path}/{new_name}; is another job writing there?"
            )

    def read_json(self, name: str) -> dict:
        """Read a small JSON document."""
        stream = self._file_system.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, document: dict) -> None:
        """Write a small JSON document. Fails if ``name`` already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._entry(temp_name))
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _entry(self, name: str):
        return self._path_type(f"{self.path}/{name}")


class VersionLog:
    """A log of sequentially numbered JSON documents in one folder. The highest version is the current one."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def current(self) -> dict:
        """Return the latest document, with its number under 'version', or an empty dict if the log is empty."""
        # Versions are contiguous, so an exponential search finds the latest without listing the folder.
        latest, step = 0, 1
        while step:
            if self._folder.exists(self._name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return self._folder.read_json(self._name(latest)) if latest else {}

    def commit(self, base: dict, **changes) -> None:
        """Commit ``base`` with ``changes`` applied as the next version. Fails if that version already exists."""
        next_version = base.get("version", 0) + 1
        self._folder.create_json(
            self._name(next_version), {**base, **changes, "version": next_version}
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"
