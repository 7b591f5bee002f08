"""Structured Streaming jobs. Each takes streams of raw rows and a lake, and returns the queries it started.

Corrections can arrive months late and must still be applied, so there are no watermarks. State remains small
because it is keyed by week, state and product, or by day. Data that grows with the number of municipalities
is stored in tables instead. Every sink is idempotent when a batch is replayed.

By default a job processes the available data and stops; pass ``every='5 minutes'`` to keep it running. Rows are
matched once, on arrival, and a running job may not see a new registry or dictionary until it is restarted.
"""

from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.functions.stats import moments
from pumpwatch.operators import anomalies, checks, marts, series, staging
from pumpwatch.operators.joins import Lookup, lookup_join, null_safe_join
from pumpwatch.operators.places import filter_resolved
from pumpwatch.plans.ingest import ingest_survey_files
from pumpwatch.plans.silver import Silver
from pumpwatch.runtime import materialize_with_metrics
from pumpwatch.sources.lake import Lake
from pumpwatch.sources.published import (
    PARTITION_BY_MONTH,
    PARTITION_BY_WEEK,
    PublishedTable,
)

STATE_PRICES = "live/state_weekly_prices"
LATEST_PRICES = "live/latest_prices"
LOAD_QUALITY = "live/load_quality"
ANOMALIES = "live/price_anomalies"
RETAIL_MARGIN = "live/retail_margin"
REJECTED_ROWS = "quarantine/streamed_prices"

# Each state store partition writes files in every micro-batch, so use few partitions for small state.
_STATE_PARTITIONS = 8
_START_LOCK = Lock()

_MAX_SNAPSHOT_FOLDERS = 256


def ingest_files(
    files: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Ingest landed files as they arrive. The ingestion log, not the checkpoint, deduplicates them by content."""

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest_survey_files(batch_df, lake)

    return [
        _start_query(
            files.writeStream.foreachBatch(ingest_batch), lake, "bronze/prices", every
        )
    ]


def state_prices(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the state-week mart, and append unparseable rows to a quarantine directory."""
    mart_df = marts.state_weekly_prices(Silver(lake.read).resolve(bronze))
    table = lake.table(STATE_PRICES, PARTITION_BY_MONTH, small_partitions=True)
    quarantine_writer = staging.rejected_prices(bronze).writeStream.option(
        "path", f"{lake.root}/{REJECTED_ROWS}"
    )
    return [
        _start_aggregate_query(
            mart_df,
            partial(_upsert, table, marts.STATE_WEEK_KEY),
            lake,
            STATE_PRICES,
            every,
        ),
        _start_query(quarantine_writer.format("parquet"), lake, REJECTED_ROWS, every),
    ]


def load_quality(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the counts of unresolved, implausible and late rows for each load day."""
    silver = Silver(lake.read)
    table = lake.table(LOAD_QUALITY)
    daily_df = checks.load_quality(
        staging.typed_prices(bronze, silver.states), silver.municipalities
    )
    return [
        _start_aggregate_query(
            daily_df, partial(_upsert, table, ["load_day"]), lake, LOAD_QUALITY, every
        )
    ]


def latest_prices(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain a snapshot of each municipality's last two prices; read it with ``read_latest_prices``.

    A batch appends snapshot rows only for its own municipalities and products. The table is compacted once appended
    rows outnumber compacted ones or span too many directories, which keeps the amortized cost per row constant.
    """
    table = lake.table(LATEST_PRICES)

    def update_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        changes, metrics = materialize_with_metrics(
            series.latest_price_snapshot(Silver(lake.read).resolve(batch_df)),
            n_rows="count(*)",
        )
        progress = table.progress()
        n_folders = sum(map(len, table.folders().values()))
        n_appended = progress.get("n_appended", 0) + metrics["n_rows"]
        if (
            n_appended <= progress.get("n_settled", 0)
            and n_folders < _MAX_SNAPSHOT_FOLDERS
        ):
            table.append(changes, n_appended=n_appended)
        else:
            if table.exists():
                changes, metrics = materialize_with_metrics(
                    series.merge_price_snapshots(table.read(), changes),
                    n_rows="count(*)",
                )
            table.replace(changes, n_settled=metrics["n_rows"], n_appended=0)

    return [
        _start_query(
            bronze.writeStream.foreachBatch(update_snapshot), lake, LATEST_PRICES, every
        )
    ]


def read_latest_prices(lake: Lake) -> DataFrame:
    """Return the snapshot maintained by ``latest_prices``, with one row per municipality and product."""
    return series.merge_price_snapshots(lake.table(LATEST_PRICES).read())


def price_anomalies(
    bronze: DataFrame, lake: Lake, every: str | None = None, threshold: float = 2.0
) -> list[StreamingQuery]:
    """Incrementally update the anomaly mart.

    A new row changes the z-score of every row for its product and week, so the price history is stored by week.
    Only the product-week groups affected by a batch are rescored and overwritten, possibly with no rows.
    """
    history = lake.table(f"{ANOMALIES}_input", PARTITION_BY_WEEK)
    mart = lake.table(ANOMALIES, PARTITION_BY_WEEK)

    def update_mart(batch_df: DataFrame, batch_id: int) -> None:
        if history.progress().get("batch_id", -1) < batch_id:
            prices_df = anomalies.select_scorable_prices(
                Silver(lake.read).resolve(batch_df)
            )
            history.append(
                prices_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id=batch_id
            )
        weeks = history.last_written()
        group_key = anomalies.PRODUCT_WEEK_KEY
        prices_df = history.read(weeks)
        affected_groups = Lookup.measure(
            prices_df.filter(f"batch_id = {batch_id}").select(*group_key).distinct()
        )
        scores_df = anomalies.group_zscore(
            lookup_join(prices_df, affected_groups, group_key, "left_semi")
        )
        anomalies_df = anomalies.filter_anomalies(scores_df, threshold)
        if mart.exists():
            anomalies_df = anomalies_df.unionByName(
                lookup_join(mart.read(weeks), affected_groups, group_key, "left_anti")
            )
        mart.replace(anomalies_df, weeks)

    return [
        _start_query(
            bronze.writeStream.foreachBatch(update_mart), lake, ANOMALIES, every
        )
    ]


def retail_margin(
    retail: DataFrame, wholesale: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update the margin mart from two bronze feeds that arrive independently.

    A stream-stream join would keep every row in state indefinitely. Instead, both feeds are unioned into one
    aggregation, and the stored aggregates are joined for the months that changed.
    """
    silver = Silver(lake.read)
    sales_df = filter_resolved(silver.resolve(retail)).selectExpr(
        *marts.STATE_WEEK_KEY, "'retail' AS side", "preco_medio_revenda"
    )
    offers_df = staging.parse_wholesale_rows(wholesale, silver.states).selectExpr(
        *staging.WHOLESALE_KEY,
        "'wholesale' AS side",
        "struct(ingested_at, preco_medio_distribuicao) AS offer",
    )
    key = (*marts.STATE_WEEK_KEY, "side")
    aggregate_df = (
        sales_df.unionByName(offers_df, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*aliased_exprs(**moments("preco_medio_revenda"), offer="max(offer)"))
    )
    aggregate_table = lake.table(
        f"{RETAIL_MARGIN}_input", PARTITION_BY_MONTH, small_partitions=True
    )
    mart = lake.table(RETAIL_MARGIN, PARTITION_BY_MONTH, small_partitions=True)

    def update_mart(changes: DataFrame) -> None:
        _upsert(aggregate_table, key, changes)
        months = aggregate_table.last_written()
        stored_df = aggregate_table.read(months)
        latest_offers_df = stored_df.filter("side = 'wholesale'").select(
            *staging.WHOLESALE_KEY, "offer.*"
        )
        mart.replace(
            marts.retail_margin(stored_df.filter("side = 'retail'"), latest_offers_df),
            months,
        )

    return [
        _start_aggregate_query(aggregate_df, update_mart, lake, RETAIL_MARGIN, every)
    ]


def _upsert(table: PublishedTable, key: Sequence[str], changes: DataFrame) -> None:
    table.merge(
        changes,
        lambda old, new: new.unionByName(null_safe_join(old, new, key, "left_anti")),
    )


def _start_aggregate_query(
    aggregate_df: DataFrame,
    apply_changes: Callable[[DataFrame], object],
    lake: Lake,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's updated aggregates to ``apply_changes``."""
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda changes, _batch_id: apply_changes(changes)
    )
    # A query reads its number of state partitions from the session config when it starts.
    conf = aggregate_df.sparkSession.conf
    partitions_key = "spark.sql.shuffle.partitions"
    with _START_LOCK:
        original_partitions = conf.get(partitions_key)
        conf.set(partitions_key, min(int(original_partitions), _STATE_PARTITIONS))
        try:
            return _start_query(writer, lake, name, every)
        finally:
            conf.set(partitions_key, original_partitions)


def _start_query(
    writer: DataStreamWriter, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{lake.root}/checkpoints/{name}"
    ).start()
