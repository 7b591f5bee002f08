"""Full rebuild of the silver and gold layers."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import aliased_exprs, quote
from pumpwatch.operators import anomalies, marts, places, staging
from pumpwatch.operators.groups import max_row_per_group
from pumpwatch.operators.joins import lookup_join
from pumpwatch.plans.silver import Silver
from pumpwatch.plans.stage import filter_accepted, publish_accepted
from pumpwatch.runtime import run_concurrently
from pumpwatch.sources.lake import FEED_TABLES, Lake

GOLD = (
    "state_weekly_prices",
    "national_price_series",
    "price_dispersion",
    "price_anomalies",
    "retail_margin",
)

_RESOLVED_PRICES = "silver/resolve_municipality"
_STATE_TOTALS = "silver/state_totals"


def build_warehouse(
    lake: Lake, strict: bool = False, anomaly_threshold: float = 2.0
) -> dict[str, DataFrame]:
    """Rebuild everything from bronze and the seeds, and return the same datasets as ``read_published_datasets``.

    Bronze is scanned once, excluding retracted loads. Unparseable price rows are quarantined; with ``strict``
    they also fail the build before silver or gold is modified. The two tables that grow with the survey
    are partitioned by week. The margin mart is empty unless the lake has a wholesale feed.
    """
    silver = Silver(partial(_read_active_rows, lake))
    return _register_views(
        silver, *_publish_prices_and_marts(silver, lake, strict, anomaly_threshold)
    )


def read_published_datasets(lake: Lake) -> dict[str, DataFrame]:
    """Return the latest build's datasets by name and register them as silver_* and gold_* temp views."""
    gold = {name: lake.table(f"gold/{name}").read() for name in GOLD}
    return _register_views(Silver(lake.read), read_published_prices(lake), gold)


def read_published_prices(lake: Lake) -> DataFrame:
    """Return the latest build's resolved prices, including the raw ``_ingested_at`` of their load."""
    return filter_accepted(lake.table(_RESOLVED_PRICES).read())


def build_as_of(lake: Lake, cutoff: datetime) -> Lake:
    """Build a point-in-time warehouse from loads and registry snapshots before ``cutoff`` (UTC), using current seeds.

    Writes to a separate lake under as_of/ and returns it. Bronze and the current gold tables are not modified.
    """

    def read_as_of(name: str) -> DataFrame:
        df = _read_active_rows(lake, name)
        if name in FEED_TABLES:
            return df.filter(
                f"{staging.LOAD_TIME.value_or_null} < TIMESTAMP_NTZ '{cutoff}'"
            )
        return (
            df.filter(f"snapshot_date < TIMESTAMP_NTZ '{cutoff}'")
            if name == "registry_snapshots"
            else df
        )

    as_of_lake = Lake(
        lake.spark, f"{lake.root}/as_of/{cutoff.isoformat().replace(':', '')}"
    )
    _publish_prices_and_marts(Silver(read_as_of), as_of_lake)
    return as_of_lake


def restatements_since(previous_lake: Lake, current_lake: Lake) -> DataFrame:
    """Return the differences in each metric of the stored state-week mart between two lakes."""
    return marts.diff_state_totals(
        previous_lake.table(_STATE_TOTALS).read(),
        current_lake.table(_STATE_TOTALS).read(),
    )


def read_margins_with_lineage(lake: Lake) -> DataFrame:
    """Return the published margin mart with the load time and source file row count of each ingested wholesale price."""
    feed = FEED_TABLES["wholesale_prices"]
    wholesale = staging.parse_wholesale_rows(
        lake.bronze(feed), Silver(lake.read).states, carry=["_file_hash"]
    )
    files = (
        lake.ledger()
        .filter(f"fonte = {quote(feed)}")
        .selectExpr("file_hash AS _file_hash", "n_rows")
    )
    order_columns = ["ingested_at", "preco_medio_distribuicao", "n_rows"]
    latest_prices = max_row_per_group(
        lookup_join(wholesale, files, ["_file_hash"], "left"),
        staging.WHOLESALE_KEY,
        order_columns,
    )
    join_keys = [*staging.WHOLESALE_KEY, "preco_medio_distribuicao"]
    margins = lake.table("gold/retail_margin").read()
    lineage_exprs = aliased_exprs(
        wholesale_loaded_at="ingested_at", wholesale_file_rows="n_rows"
    )
    return margins.join(latest_prices, join_keys, "left").select(
        *margins.columns, *lineage_exprs
    )


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals for each dataset: row count, first and last week, and the sum of its price column."""

    def aggregate_totals(name: str, df: DataFrame) -> DataFrame:
        week_expr = "data_inicial" if "data_inicial" in df.columns else "date(NULL)"
        price_columns = (
            "preco_medio_revenda",
            "preco_maximo_uf",
            "preco_maximo_brasil",
        )
        price_expr = next(
            (column for column in price_columns if column in df.columns), "NULL"
        )
        return df.agg(
            *aliased_exprs(
                dataset=quote(name),
                layer=quote(_get_layer(name)),
                n_rows="count(*)",
                first_week=f"min({week_expr})",
                last_week=f"max({week_expr})",
                price_total=f"CAST(sum({price_expr}) AS DECIMAL(30, 3))",
            )
        )

    return reduce(
        DataFrame.union, (aggregate_totals(name, df) for name, df in datasets.items())
    )


def _read_active_rows(lake: Lake, name: str) -> DataFrame:
    return (
        lake.without_retracted(lake.read(name))
        if name == "weekly_prices"
        else lake.read(name)
    )


def _publish_prices_and_marts(
    silver: Silver, lake: Lake, strict: bool = False, anomaly_threshold: float = 2.0
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the resolved prices and the marts derived from them. Three marts share one stored aggregate table."""
    flagged_prices = staging.parse_and_flag_prices(
        silver.raw("weekly_prices"), silver.states
    )
    resolved = publish_accepted(
        silver.municipalities.resolve_marked(flagged_prices),
        lake,
        _RESOLVED_PRICES,
        strict,
    )
    totals = lake.table(_STATE_TOTALS).rebuild(marts.aggregate_state_totals(resolved))

    def publish_mart(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return lake.table(f"gold/{name}").rebuild(
            build(), ["data_inicial"] if name == "price_dispersion" else []
        )

    builders = {
        "state_weekly_prices": lambda: totals.select(*marts.STATE_WEEK_COLUMNS),
        "national_price_series": lambda: marts.national_series_from_totals(totals),
        "price_dispersion": lambda: marts.price_dispersion(resolved),
        "price_anomalies": lambda: anomalies.price_anomalies(
            anomalies.group_zscore(anomalies.select_scorable_prices(resolved)),
            anomaly_threshold,
        ),
        "retail_margin": lambda: marts.retail_margin(totals, silver.wholesale),
    }
    gold = run_concurrently(
        lake.spark, *(partial(publish_mart, name, builders[name]) for name in GOLD)
    )
    return resolved, dict(zip(GOLD, gold))


def _register_views(
    silver: Silver, prices: DataFrame, gold: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    resolved = prices.drop("_ingested_at")
    datasets = {
        "typed_prices": places.restore_unmatched_input(resolved),
        "municipality_dimension": silver.dimension,
        "resolve_municipality": resolved.drop("first_match"),
        **gold,
    }
    for name, df in datasets.items():
        df.createOrReplaceTempView(f"{_get_layer(name)}_{name}")
    return datasets


def _get_layer(name: str) -> str:
    return "gold" if name in GOLD else "silver"
