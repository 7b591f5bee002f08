"""Queries for the silver layer: typed datasets and municipality matching."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.domain import COLUMN_ALIASES
from pumpwatch.operators import history, places, staging
from pumpwatch.plans import ingest, stage
from pumpwatch.plans.silver import Silver
from pumpwatch.queries._lakes import LOOKUP_TABLES, create_scratch_lake
from pumpwatch.sources.tables import read_table


def typed_prices(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse and standardize the weekly survey. Malformed rows are quarantined, or raise an error if ``strict``."""
    return stage.stage_weekly_prices(
        create_scratch_lake(spark, folder, "weekly_prices", "state_map"), strict
    )


def recover_localized_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Recover quarantined rows that parse when decimal commas and day-first dates are allowed."""
    lake = create_scratch_lake(spark, folder, "weekly_prices", "state_map")
    stage.quarantine_weekly_prices(lake)
    return stage.reprocess_quarantine(lake)


def recover_renamed_columns(
    spark: SparkSession, folder: str, aliases: Mapping[str, str] = COLUMN_ALIASES
) -> DataFrame:
    """Ingest landed files and parse their weekly rows, recovering values from renamed columns."""
    lake = create_scratch_lake(spark, folder, "ingestion_log", "state_map")
    ingest.ingest_survey_files(read_table(spark, folder, "landed_files"), lake)
    return stage.recover_renamed_columns(lake, aliases).drop("ingested_at")


def rejected_price_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invalid cells in each file that cause weekly survey rows to be quarantined."""
    return staging.count_rejected_cells(
        Silver.of_folder(spark, folder).raw("weekly_prices")
    )


def lenient_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Profile how each distinct margin and coefficient value is parsed, including those silently cast to null."""
    return staging.profile_lenient_cells(read_table(spark, folder, "weekly_prices"))


def municipality_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the municipalities in the latest registry snapshot, with the join key for name matching."""
    return Silver.of_folder(spark, folder).dimension


def resolve_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Match typed prices to municipalities, directly or through the name exceptions, keeping unresolved rows."""
    return Silver.of_folder(spark, folder).resolved


def resolved_only(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed prices matched to a municipality, which are the input to every mart."""
    return places.filter_resolved(Silver.of_folder(spark, folder).resolved)


def typed_wholesale(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest wholesale price per week, state and product. Invalid rows are quarantined."""
    return stage.stage_wholesale(
        create_scratch_lake(spark, folder, "wholesale_prices", "state_map")
    )


def resolve_station_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one retail price per station, product and day. Malformed and unresolved rows are quarantined."""
    return stage.stage_station_quotes(
        create_scratch_lake(spark, folder, "station_prices", *LOOKUP_TABLES)
    )


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each municipality's version history from the registry snapshots, with validity periods (SCD Type 2)."""
    return stage.publish_registry_history(
        create_scratch_lake(spark, folder, "registry_snapshots")
    )


def resolve_former_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return unresolved prices whose name matches the registry snapshot as of their survey week."""
    silver = Silver.of_folder(spark, folder)
    return history.resolve_former_names(
        silver.resolved, silver.raw("registry_snapshots")
    )
