"""Staging jobs for individual feeds. Each quarantines rejected rows with all raw columns and returns the valid rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from pumpwatch.domain import COLUMN_ALIASES, WEEKLY_FEED
from pumpwatch.operators import history, staging
from pumpwatch.plans.silver import Silver
from pumpwatch.runtime import run_concurrently
from pumpwatch.sources.lake import Lake

REJECTED_PRICES = "quarantine/weekly_prices"
UNRECOVERED_PRICES = "quarantine/weekly_prices_unrecovered"
REJECTED_RENAMED_PRICES = "quarantine/weekly_prices_with_aliases"
REJECTED_WHOLESALE = "quarantine/wholesale_prices"
REJECTED_STATION_ROWS = "quarantine/station_prices"
TYPED_PRICES = "silver/typed_prices"
RECOVERED_PRICES = "silver/recovered_prices"
REGISTRY_HISTORY = "silver/registry_history"


def quarantine_weekly_prices(lake: Lake) -> None:
    """Overwrite the weekly survey's quarantine table with the bronze rows that fail strict parsing."""
    lake.table(REJECTED_PRICES).replace(
        staging.rejected_prices(lake.read("weekly_prices"))
    )


def publish_accepted(
    flagged_prices: DataFrame, lake: Lake, table_name: str, strict: bool = False
) -> DataFrame:
    """Write ``parse_and_flag_prices`` output to ``table_name``, partitioned by week, and return the accepted rows.

    Rejected rows overwrite the quarantine table. With ``strict`` they also raise, leaving the target table unchanged.
    Rows are not shuffled between parsing and writing, so each week gets one file per task that has rows for it.
    """

    def quarantine_rejected(written: DataFrame) -> None:
        rejected = staging.rejected_prices(
            written.filter("is_rejected").select("raw_row.*")
        )
        rejected = lake.table(REJECTED_PRICES).rebuild(rejected)
        if strict and (row := rejected.first()):
            raise ValueError(f"{staging.UNPARSEABLE_ROW_MESSAGE} {row._source_file}")

    partition_columns = ("is_rejected", "data_inicial")
    return filter_accepted(
        lake.table(table_name).rebuild(
            flagged_prices, partition_columns, inspect=quarantine_rejected
        )
    )


def filter_accepted(flagged_prices: DataFrame) -> DataFrame:
    """Return the successfully parsed rows from ``parse_and_flag_prices`` output."""
    return flagged_prices.filter("NOT is_rejected").drop(*staging.OUTCOME_COLUMNS)


def stage_weekly_prices(lake: Lake, strict: bool = False) -> DataFrame:
    """Parse the weekly survey in one pass, quarantine the unparseable rows and return the valid rows."""
    flagged_prices = staging.parse_and_flag_prices(
        lake.read("weekly_prices"), Silver(lake.read).states
    )
    return publish_accepted(flagged_prices, lake, TYPED_PRICES, strict).drop(
        "_ingested_at"
    )


def recover_renamed_columns(
    lake: Lake, aliases: Mapping[str, str] = COLUMN_ALIASES
) -> DataFrame:
    """Parse the weekly rows loaded into the lake, filling missing values from the columns named in ``aliases``.

    Bronze is not modified. Returns the valid rows with their ``n_recovered`` cell count, and quarantines the rest.
    """
    coalesced = staging.coalesce_column_aliases(lake.bronze(WEEKLY_FEED), aliases)
    lake.table(REJECTED_RENAMED_PRICES).replace(staging.rejected_prices(coalesced))
    return staging.typed_prices(
        coalesced, Silver(lake.read).states, carry=["n_recovered"]
    )


def reprocess_quarantine(lake: Lake) -> DataFrame:
    """Reparse quarantined weekly rows with localized formats. Return the recovered rows and store the rest separately."""
    rejected = lake.table(REJECTED_PRICES).read()
    recovered_table = lake.table(RECOVERED_PRICES)
    run_concurrently(
        lake.spark,
        partial(
            recovered_table.replace,
            staging.recover_localized_prices(rejected, Silver(lake.read).states),
        ),
        partial(
            lake.table(UNRECOVERED_PRICES).replace,
            staging.rejected_prices(rejected, localized=True),
        ),
    )
    return recovered_table.read()


def stage_wholesale(lake: Lake) -> DataFrame:
    """Quarantine the invalid rows of the wholesale feed and return its current prices."""
    silver = Silver(lake.read)
    lake.table(REJECTED_WHOLESALE).replace(
        staging.rejected_wholesale(silver.raw("wholesale_prices"), silver.states)
    )
    return silver.wholesale


def stage_station_quotes(lake: Lake) -> DataFrame:
    """Quarantine the unparseable and unresolved rows of the station feed and return its quotes."""
    silver = Silver(lake.read)
    rejected = staging.rejected_station_rows(
        silver.raw("station_prices"), silver.states, silver.municipalities
    )
    lake.table(REJECTED_STATION_ROWS).replace(rejected)
    return silver.quotes


def publish_registry_history(lake: Lake) -> DataFrame:
    """Overwrite the municipality version history and return the stored table."""
    table = lake.table(REGISTRY_HISTORY)
    table.replace(history.registry_history(lake.read("registry_snapshots")))
    return table.read()
