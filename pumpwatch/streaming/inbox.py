"""Streaming sources for inboxes: folders that continuously receive a raw table's rows as Parquet files."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pumpwatch.functions.sql import row_hash
from pumpwatch.runtime import run_concurrently, new_scratch_path, unsorted_writes
from pumpwatch.sources.files import Folder
from pumpwatch.sources.published import empty_frame
from pumpwatch.sources.tables import SCHEMAS


def read_inbox(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the files under ``path`` as a stream with the declared schema of the raw ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_end(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    tables: Mapping[str, DataFrame],
    start: Callable[..., Sequence[StreamingQuery]],
    n_batches: int = 3,
) -> None:
    """Replay stored raw ``tables`` through a streaming job, to backfill its output or test restart recovery.

    Rows are hash-partitioned into batches, regardless of event time. After each batch arrives, the job is
    restarted as ``start(one stream per table)`` and must recover from its checkpoint alone.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    write_tasks = []
    for name, df in tables.items():
        batched_df = df.selectExpr(
            "*", f"pmod({row_hash(df.columns)}, {n_batches}) AS delivery"
        )
        writer = batched_df.write.option("compression", "zstd").partitionBy("delivery")
        write_tasks.append(partial(writer.parquet, f"{folder.path}/pending/{name}"))
        # Initialize the inbox with a zero-row file, so that even an empty table produces a micro-batch and an output.
        write_tasks.append(
            partial(
                empty_frame(spark, SCHEMAS[name]).write.parquet,
                f"{folder.path}/inbox/{name}",
            )
        )
    with unsorted_writes(spark):
        run_concurrently(spark, *write_tasks)
    for batch_index in range(n_batches):
        for name in tables:
            if folder.exists(pending_path := f"pending/{name}/delivery={batch_index}"):
                folder.rename(pending_path, f"inbox/{name}/{batch_index}")
        run_to_end(
            start(
                *(
                    read_inbox(spark, f"{folder.path}/inbox/{name}", name)
                    for name in tables
                )
            )
        )
