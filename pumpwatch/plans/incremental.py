"""Incremental table updates that merge new loads into the affected partitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.domain import WEEKLY_FEED
from pumpwatch.functions.sql import quote
from pumpwatch.operators import marts
from pumpwatch.operators.joins import Lookup, lookup_join
from pumpwatch.operators.staging import LOAD_TIME, deduplicate_prices
from pumpwatch.plans.silver import Silver
from pumpwatch.runtime import materialize_with_metrics
from pumpwatch.sources.lake import RETRACTED_LOADS, Lake
from pumpwatch.sources.published import PARTITION_BY_MONTH, PARTITION_BY_WEEK

CURRENT_PRICES = "silver/current_prices"
STATE_WEEK_TOTALS = "gold/state_weekly_totals"

_LOAD_LOG = "gold/state_weekly_totals_loads"

# A load's ID is its file hash. Imported history has no hash, so it uses the file name, ingestion time and period.
_HISTORY_LOAD_ID = "to_json(array(_source_file, _ingested_at, ano_mes)) AS load"


def upsert_current_prices(resolved: DataFrame, lake: Lake) -> DataFrame:
    """Upsert a batch of resolved rows into the current prices table and return the table.

    The row kept for a key does not depend on the batch it arrived in, so batches may be replayed or reordered.
    """
    table = lake.table(CURRENT_PRICES, PARTITION_BY_MONTH)
    if table.exists():
        table.merge(
            deduplicate_prices(resolved),
            lambda existing, batch: deduplicate_prices(existing.unionByName(batch)),
        )
    else:
        table.replace(deduplicate_prices(resolved))
    return table.read()


def refresh_state_prices(lake: Lake, until: datetime | None = None) -> None:
    """Merge unprocessed loads, optionally only those timestamped before ``until``, into the stored state-week mart.

    The mart stores exact sums, so only new rows are resolved and only their weeks are rewritten. Processed loads are
    committed with the mart's rows, so each is counted exactly once regardless of its timestamp. A retraction triggers
    a full rebuild. Rows already processed are not matched again when the registry or the dictionary changes.
    """
    table = lake.table(STATE_WEEK_TOTALS, PARTITION_BY_WEEK, small_partitions=True)
    load_log = lake.table(_LOAD_LOG, "string(refresh)")
    progress = table.progress()
    retractions = lake.table(RETRACTED_LOADS).folders()
    refresh_id = progress.get("refresh", -1) + 1
    full_refresh_id = (
        progress["since"] if progress.get("retractions") == retractions else refresh_id
    )

    pending_loads = _get_completed_loads(lake, until)
    if full_refresh_id < refresh_id:
        pending_loads = pending_loads.join(
            load_log.read(list(map(str, range(full_refresh_id, refresh_id)))),
            "load",
            "left_anti",
        )
    pending_loads, metrics = Lookup.measure_with(
        pending_loads, periods="collect_set(ano_mes)"
    )
    if full_refresh_id < refresh_id and not metrics["periods"]:
        return
    # This log partition is committed only once the mart records its refresh ID; a retry before then overwrites it.
    load_log.replace(
        pending_loads.rows.selectExpr("load", f"{refresh_id} AS refresh"),
        [str(refresh_id)],
    )

    weekly_rows = _read_weekly_rows(lake).filter(
        F.col("ano_mes").isin(list(metrics["periods"]))
    )
    increment = Silver(lake.read).resolve(
        lake.without_retracted(
            lookup_join(weekly_rows, pending_loads, ["load"], "left_semi")
        )
    )
    totals = marts.aggregate_state_totals(
        increment, first_refresh=f"min({refresh_id})", last_refresh=f"max({refresh_id})"
    )
    affected_weeks = None
    if full_refresh_id < refresh_id:
        totals, metrics = materialize_with_metrics(
            totals, weeks=f"collect_set({PARTITION_BY_WEEK})"
        )
        combined_totals = table.read(metrics["weeks"]).unionByName(totals)
        affected_weeks = metrics["weeks"]
        totals = marts.merge_state_totals(
            combined_totals,
            first_refresh="min(first_refresh)",
            last_refresh="max(last_refresh)",
        )
    table.replace(
        totals,
        affected_weeks,
        refresh=refresh_id,
        since=full_refresh_id,
        retractions=retractions,
    )


def read_refreshed_state_prices(lake: Lake) -> DataFrame:
    """Read the mart with each group's action in the last incremental refresh: 'kept', 'updated' or 'inserted'."""
    table = lake.table(STATE_WEEK_TOTALS)
    totals, progress = table.read(), table.progress()
    last_increment_id = max(progress["refresh"], progress["since"] + 1)
    action_sql = f"IF(last_refresh < {last_increment_id}, 'kept', IF(first_refresh < {last_increment_id}, 'updated', 'inserted'))"
    return totals.selectExpr(
        *marts.STATE_WEEK_COLUMNS, f"{action_sql} AS refresh_action"
    )


def _get_completed_loads(lake: Lake, until: datetime | None) -> DataFrame:
    """Return the weekly loads and their periods from the imported history and the ledger."""
    history_loads = (
        lake.history("weekly_prices")
        .select("_source_file", "_ingested_at", "ano_mes")
        .distinct()
    )
    ledger_loads = (
        lake.ledger()
        .filter(f"fonte = {quote(WEEKLY_FEED)}")
        .select("file_hash", "ano_mes", "logged_at")
    )
    loads = history_loads.selectExpr(_HISTORY_LOAD_ID, "ano_mes", "_ingested_at").union(
        ledger_loads
    )
    is_before_cutoff = (
        f"{LOAD_TIME.value_or_null} < TIMESTAMP_NTZ '{until}'" if until else "true"
    )
    return loads.filter(is_before_cutoff).select("load", "ano_mes")


def _read_weekly_rows(lake: Lake) -> DataFrame:
    history = lake.history("weekly_prices")
    return history.selectExpr("*", _HISTORY_LOAD_ID).union(
        lake.bronze(WEEKLY_FEED).select(*history.columns, "_file_hash")
    )
