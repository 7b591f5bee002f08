"""Spark session setup, shared scratch space and reliable materialization."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from pumpwatch.functions.sql import aliased_exprs

# These settings only affect performance and housekeeping; no result depends on them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Limit memory use, since each open Parquet file has its own buffers.
_MAX_OPEN_FILES_PER_TASK = 48
_OPEN_FILES_USERS = Counter()
_OPEN_FILES_LOCK = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` override them."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("pumpwatch").config(map=options).getOrCreate()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the lake stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder, visible to every executor, that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="pumpwatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the SQL ``aggregates`` over them in the same pass."""
    observation = Observation()
    checkpointed = materialize(rows.observe(observation, *aliased_exprs(**aggregates)))
    return checkpointed, observation.get


def materialize_step(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage, for use in iterative self-joins.

    A checkpoint inherits its plan's size estimate, which each self-join squares until the optimizer stalls
    on big-integer arithmetic. A Parquet table's size is estimated from its files instead.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers so partitioned writes avoid sorting and spilling.

    A task that hits the open-file limit falls back to sorting its remaining rows. An existing session limit is preserved.
    """
    jvm_session = spark._jsparkSession
    with _OPEN_FILES_LOCK:
        if (
            uses_override := jvm_session in _OPEN_FILES_USERS
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(OPEN_FILES_SETTING, _MAX_OPEN_FILES_PER_TASK)
            _OPEN_FILES_USERS[jvm_session] += 1
    try:
        yield
    finally:
        # Spark reads the setting at both planning and execution, so unset it only when the reference count reaches zero.
        if uses_override:
            with _OPEN_FILES_LOCK:
                _OPEN_FILES_USERS[jvm_session] -= 1
                if not _OPEN_FILES_USERS[jvm_session]:
                    del _OPEN_FILES_USERS[jvm_session]
                    spark.conf.unset(OPEN_FILES_SETTING)


def observe_row_count(rows: DataFrame, metric_prefix: str) -> DataFrame:
    """Report the row count to Spark's query listeners, under a name starting with ``metric_prefix``.

    The observation is also an optimization barrier: it blocks predicate pushdown and ends the codegen stage.
    """
    return rows.observe(
        f"{metric_prefix}_{uuid.uuid4().hex}", *aliased_exprs(n_rows="count(*)")
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
