"""Queries that build and maintain the warehouse."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.plans import compaction, export, incremental, refresh, warehouse
from pumpwatch.plans.silver import Silver
from pumpwatch.queries._lakes import LOOKUP_TABLES, create_scratch_lake
from pumpwatch.runtime import run_concurrently, unsorted_writes
from pumpwatch.sources.seeds import SEEDS
from pumpwatch.sources.tables import PARTITION_COLUMNS, read_table


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the silver views and gold marts, and return each dataset's control totals."""
    return warehouse.compute_control_totals(
        warehouse.build_warehouse(
            create_scratch_lake(spark, folder, "weekly_prices", *LOOKUP_TABLES)
        )
    )


def weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly pipeline, from registry downloads and seeds to validated marts, and return its summary."""
    lake = create_scratch_lake(spark, folder, "weekly_prices", "registry_snapshots")
    seeds = {name: read_table(spark, folder, name) for name in SEEDS}
    return refresh.weekly_refresh(
        read_table(spark, folder, "registry_payloads"), seeds, lake
    ).summary()


def files_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed files to the price history, rebuild and validate, and return the state-week mart."""
    lake = create_scratch_lake(
        spark, folder, "weekly_prices", "ingestion_log", *LOOKUP_TABLES
    )
    return refresh.files_to_gold(
        read_table(spark, folder, "landed_files"), lake
    ).datasets["state_weekly_prices"]


def dictionary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Merge unambiguous suggestions into the name exceptions, republish gold, and report the improvement by state."""
    return refresh.dictionary_backfill(
        create_scratch_lake(spark, folder, "weekly_prices", *LOOKUP_TABLES)
    )


def retract_superseded_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild without duplicate loads and fully superseded files, and report the outcome for each load."""
    return refresh.retract_superseded_loads(
        create_scratch_lake(spark, folder, "weekly_prices", *LOOKUP_TABLES)
    )


def gold_as_of(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Publish gold as of ``cutoff`` alongside the current version, and return the restated state-week values."""
    lake = create_scratch_lake(spark, folder, "weekly_prices", *LOOKUP_TABLES)
    snapshot, _ = run_concurrently(
        spark,
        lambda: warehouse.build_as_of(lake, cutoff),
        lambda: warehouse.build_warehouse(lake),
    )
    return warehouse.restatements_since(snapshot, lake)


def export_municipality_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold, export one JSON document per municipality with its full history, and read them back."""
    lake = create_scratch_lake(spark, folder, "weekly_prices", *LOOKUP_TABLES)
    warehouse.build_warehouse(lake)
    return export.export_municipality_documents(lake)


def upsert_current_prices(
    spark: SparkSession, folder: str, first_run: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Build the current prices table from loads before ``first_run``, then upsert the later loads."""
    silver = Silver.of_folder(spark, folder)
    lake = create_scratch_lake(spark, folder)
    incremental.upsert_current_prices(silver.loaded_between(end=first_run), lake)
    return incremental.upsert_current_prices(
        silver.loaded_between(start=first_run), lake
    )


def incremental_mart_refresh(
    spark: SparkSession, folder: str, first_run: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Publish the state-week mart as of ``first_run``, then refresh only the weeks affected by later loads."""
    lake = create_scratch_lake(spark, folder, "weekly_prices", *LOOKUP_TABLES)
    incremental.refresh_state_prices(lake, until=first_run)
    incremental.refresh_state_prices(lake)
    return incremental.read_refreshed_state_prices(lake)


def compact_bronze(spark: SparkSession, folder: str, n_writers: int = 4) -> DataFrame:
    """Import the weekly feed with ``n_writers`` writers per partition, compact it, and return partition statistics."""
    lake = create_scratch_lake(spark, folder)
    weekly_prices = read_table(spark, folder, "weekly_prices")
    shards = (
        weekly_prices.filter(f"_metadata.row_index % {n_writers} = {writer_id}")
        for writer_id in range(n_writers)
    )
    with unsorted_writes(spark):
        reduce(DataFrame.union, shards).write.partitionBy(*PARTITION_COLUMNS).parquet(
            lake.bronze_store.path
        )
    file_stats = compaction.compact_bronze(lake)
    agg_exprs = aliased_exprs(
        n_rows="sum(n)",
        n_sources="count(DISTINCT _source_file)",
        n_loads="count(DISTINCT _ingested_at)",
    )
    rows_per_load = (
        lake.bronze()
        .groupBy(*PARTITION_COLUMNS, "_source_file", "_ingested_at")
        .agg(*aliased_exprs(n="count(*)"))
    )
    return (
        rows_per_load.groupBy(*PARTITION_COLUMNS)
        .agg(*agg_exprs)
        .join(file_stats, list(PARTITION_COLUMNS))
    )
