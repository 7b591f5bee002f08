"""Queries that ingest landed files and registry downloads into bronze."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.domain import WEEKLY_FEED
from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.operators import audits
from pumpwatch.plans import ingest, lookups
from pumpwatch.queries._lakes import create_scratch_lake
from pumpwatch.runtime import run_concurrently, materialize, new_scratch_path
from pumpwatch.sources import headers, landing, registry, seeds
from pumpwatch.sources.delimited import read_delimited_grid
from pumpwatch.sources.lake import Lake
from pumpwatch.sources.tables import SURVEY_COLUMNS, read_table
from pumpwatch.sources.workbook import read_workbook_grid

LENIENT_RULES = landing.ReadingRules(
    feed_corrections={"semanal": WEEKLY_FEED},
    csv_extensions=("csv", "txt"),
    fallback_encoding="ISO-8859-1",
    header_rows=200,
)


def file_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the SHA-256 digest and size of each landed file."""
    return landing.fingerprint(read_table(spark, folder, "landed_files"))


def skip_ingested_files(spark: SparkSession, folder: str) -> DataFrame:
    """Classify landed files as new, duplicate or already ingested, without decoding them."""
    return landing.plan_load(
        read_table(spark, folder, "landed_files"),
        read_table(spark, folder, "ingestion_log"),
    )


def delimited_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed CSV files into numbered rows of untyped cells, detecting each file's delimiter."""
    return read_delimited_grid(
        landing.filter_by_format(_read_landed_files(spark, folder), "csv")
    )


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the first sheet of each landed workbook into numbered rows of untyped cells."""
    return read_workbook_grid(
        landing.filter_by_format(_read_landed_files(spark, folder), "xlsx")
    )


def header_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed file's header row and column names, or nulls if it has no header."""
    detected_headers = _detect_landed_headers(spark, folder)
    return (
        read_table(spark, folder, "landed_files")
        .select("file_path")
        .join(detected_headers, "file_path", "left")
    )


def header_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot landed files to one row per data cell, with the column name from the file's header."""
    grid = materialize(landing.read_grid(_read_landed_files(spark, folder)))
    return headers.unpivot_cells(grid, headers.detect_headers(grid))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and extra columns in landed files, relative to their feed's usual schema."""
    detected_headers = _detect_landed_headers(spark, folder)
    feeds = read_table(spark, folder, "landed_files").select("file_path", "fonte")
    return audits.detect_schema_drift(
        detected_headers.join(feeds, "file_path"),
        read_table(spark, folder, "ingestion_log"),
    )


def ingest_survey_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed files into bronze, deduplicated by content and feed, and return each file's status."""
    return ingest.ingest_survey_files(
        _read_landed_files(spark, folder),
        create_scratch_lake(spark, folder, "ingestion_log"),
    )


def ingestion_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed files and return the new ledger records, without run-specific timestamps and paths."""
    return (
        _ingest_into_new_lake(spark, folder).ledger().drop("logged_at", "output_path")
    )


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed files and read the weekly feed back as one table, regardless of source layout."""
    return (
        _ingest_into_new_lake(spark, folder)
        .read("weekly_prices")
        .select(*SURVEY_COLUMNS, "_source_file", "ano_mes")
    )


def ingest_restart(
    spark: SparkSession, folder: str, failure_date: date = date(2026, 2, 1)
) -> DataFrame:
    """Simulate a failure between the bronze and ledger writes, rerun ingestion, and reconcile the two."""
    files = _read_landed_files(spark, folder)
    lake = create_scratch_lake(spark, folder, "ingestion_log")
    ingest.prepare_load(
        files.filter(f"received_at < TIMESTAMP_NTZ '{failure_date}'"), lake
    ).write_bronze()
    reopened_lake = Lake(spark, lake.root)
    ingest.ingest_survey_files(files, reopened_lake)
    return ingest.reconcile_loaded_files(reopened_lake).select(
        "fonte", "file_hash", "bronze_rows", "ledger_records", "logged_rows"
    )


def replay_refused_files(
    spark: SparkSession, folder: str, rules: landing.ReadingRules = LENIENT_RULES
) -> DataFrame:
    """Ingest landed files, reprocess the rejected ones with more lenient rules, and report each outcome."""
    lake = _ingest_into_new_lake(spark, folder)
    statuses = ingest.replay_refused_files(
        _read_landed_files(spark, folder), lake, rules
    )
    status_columns = ["file_path", "fonte", "file_hash", "first_status", "status"]
    reconciled = statuses.select(status_columns).join(
        ingest.reconcile_loaded_files(lake), status_columns[:3], "left"
    )
    return reconciled.select(
        *status_columns, "header_row", "column_names", "bronze_rows"
    )


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ledger with bronze to find files that were loaded twice, never logged or lost."""
    feeds = [
        read_table(spark, folder, name)
        for name in ("weekly_prices", "monthly_prices", "station_prices")
    ]
    return audits.reconcile_ledger(feeds, read_table(spark, folder, "ingestion_log"))


def registry_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the municipalities from all parseable registry pages into five columns."""
    pages = registry.parse_pages(read_table(spark, folder, "registry_payloads"))
    return registry.flatten_pages(pages).drop("fetched_at")


def ingest_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Store each day's latest valid registry download as a snapshot and return the stored snapshots."""
    lake = create_scratch_lake(spark, folder)
    lookups.ingest_registry(read_table(spark, folder, "registry_payloads"), lake)
    timestamp_exprs = aliased_exprs(ingested_at="CAST(_ingested_at AS TIMESTAMP_NTZ)")
    return lake.read("registry_snapshots").select(
        "snapshot_date", *registry.REGISTRY_COLUMNS, *timestamp_exprs
    )


def load_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Export the state map and name exceptions as CSV, load them as seeds, and return their union."""
    lake = create_scratch_lake(spark, folder)
    export_path = new_scratch_path(spark, "seeds")
    run_concurrently(
        spark,
        *(
            partial(
                seeds.export_seed, read_table(spark, folder, name), export_path, name
            )
            for name in seeds.SEEDS
        ),
    )
    lookups.load_seeds(
        {name: seeds.read_seed(spark, export_path, name) for name in seeds.SEEDS}, lake
    )
    states = lake.read("state_map").selectExpr(
        "'state_map' AS seed", "uf_nome AS lookup_name", "uf_sigla"
    )
    exceptions = lake.read("name_exceptions").selectExpr(
        "'name_exceptions' AS seed",
        "nome_anp_normalizado AS lookup_name",
        "* EXCEPT (nome_anp_normalizado)",
    )
    return states.unionByName(exceptions, allowMissingColumns=True)


def _read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def _detect_landed_headers(spark: SparkSession, folder: str) -> DataFrame:
    return headers.detect_headers(
        landing.read_grid(_read_landed_files(spark, folder), headers.HEADER_SEARCH_ROWS)
    )


def _ingest_into_new_lake(spark: SparkSession, folder: str) -> Lake:
    lake = create_scratch_lake(spark, folder, "ingestion_log")
    ingest.ingest_survey_files(_read_landed_files(spark, folder), lake)
    return lake
