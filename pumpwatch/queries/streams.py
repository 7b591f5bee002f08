"""Backfills of the streaming jobs: each replays whole tables, with restarts, and returns the stored result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.plans.ingest import reconcile_loaded_files
from pumpwatch.queries._lakes import LOOKUP_TABLES, create_scratch_lake
from pumpwatch.sources.lake import Lake
from pumpwatch.sources.tables import read_table
from pumpwatch.streaming import jobs
from pumpwatch.streaming.inbox import replay


def stream_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed files as a stream and return the new ledger records with their bronze row counts."""
    lake = _run_stream_backfill(spark, folder, jobs.ingest_files, "landed_files")
    return reconcile_loaded_files(lake).selectExpr(
        "fonte",
        "file_hash",
        "file_path",
        "header_row",
        "logged_rows AS n_rows",
        "n_cols",
        "bronze_rows",
    )


def stream_state_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the state-week mart from bronze rows, including arbitrarily late data."""
    return (
        _run_stream_backfill(spark, folder, jobs.state_prices, "weekly_prices")
        .table(jobs.STATE_PRICES)
        .read()
    )


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Track the latest and previous price for each municipality and product."""
    latest_prices = jobs.read_latest_prices(
        _run_stream_backfill(spark, folder, jobs.latest_prices, "weekly_prices")
    )
    return latest_prices.drop("latest_load", "previous_load")


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count unresolved names, implausible prices and late rows per load date."""
    return (
        _run_stream_backfill(spark, folder, jobs.load_quality, "weekly_prices")
        .table(jobs.LOAD_QUALITY)
        .read()
    )


def stream_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the anomaly mart, retracting anomalies that later rows invalidate."""
    return (
        _run_stream_backfill(spark, folder, jobs.price_anomalies, "weekly_prices")
        .table(jobs.ANOMALIES)
        .read()
    )


def stream_retail_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the margin mart from independent retail and wholesale price streams."""
    lake = _run_stream_backfill(
        spark, folder, jobs.retail_margin, "weekly_prices", "wholesale_prices"
    )
    return lake.table(jobs.RETAIL_MARGIN).read()


def _run_stream_backfill(
    spark: SparkSession, folder: str, job: Callable, *source_tables: str
) -> Lake:
    lake = create_scratch_lake(spark, folder, "ingestion_log", *LOOKUP_TABLES)
    replay(
        {name: read_table(spark, folder, name) for name in source_tables},
        partial(job, lake=lake),
    )
    return lake
