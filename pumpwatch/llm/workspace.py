"""Intermediate tables on shared storage that survive executor loss and are deleted once no longer needed."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.runtime import materialize, new_scratch_path

# Makes Spark delete shuffle files when a query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """The tables that one job writes under ``spark.checkpoint.dir``.

    Leaving the ``with`` block removes them, except those passed to ``keep``, which the job's result still
    reads. Only folders that this object created are ever removed.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose = spark, purpose
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._paths)

    def store(
        self, rows: DataFrame, dictionaries: bool = True, codec: str | None = None
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet. Disabling dictionary encoding is faster for data that is mostly hashes."""
        path = new_scratch_path(self._spark, self._purpose)
        with session_setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.option("parquet.enable.dictionary", dictionaries).parquet(
                path, compression=codec
            )
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def store_with(
        self, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize ``rows`` with ``store`` and collect SQL ``aggregates`` as observed metrics in the same pass."""
        observation = Observation()
        return (
            self.store(rows.observe(observation, *aliased_exprs(**aggregates))),
            observation.get,
        )

    def checkpoint(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Checkpoint ``rows`` in Spark's row format and return the table and its partition count.

        Unlike ``store``, this does not support column pruning, but arrays are copied in bulk.
        """
        table = materialize(rows)
        checkpoint_rdd = table._jdf.queryExecution().logical().rdd()
        self._paths[table] = checkpoint_rdd.getCheckpointFile().get()
        return table, checkpoint_rdd.getNumPartitions()

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a stored table from cleanup on exit."""
        del self._paths[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete stored tables that are no longer needed."""
        for table in tables:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
