"""Load monitoring: detection of stale feeds and superseded loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from pumpwatch.functions.cells import date_cell
from pumpwatch.functions.sql import all_not_null, aliased_exprs, quote
from pumpwatch.operators.places import StateLookup
from pumpwatch.operators.staging import LOAD_TIME, PRICE_KEY
from pumpwatch.runtime import materialize_with_metrics
from pumpwatch.sources.tables import LINEAGE_COLUMNS

MAX_AGE_DAYS = {"weekly": 14, "monthly": 45, "station": 45, "wholesale": 14}


def feed_freshness(
    feeds: Mapping[str, DataFrame],
    state_map: DataFrame,
    max_age_days: Mapping[str, int] = MAX_AGE_DAYS,
) -> DataFrame:
    """Report rows ingested in the prior week and the age of the latest date covered so far, per feed, state and Monday.

    A feed is ``stale`` in a state when that age is unknown or exceeds its limit. Mondays with no loads are included.
    Rows missing a state, a parseable date or a load time are ignored, as are rows dated after their load.
    """
    state_lookup = StateLookup(state_map)
    arrivals_df = reduce(
        DataFrame.union,
        (_count_feed_arrivals(feed, bronze_df) for feed, bronze_df in feeds.items()),
    )
    matched_df = state_lookup.attach(arrivals_df).filter("uf_sigla IS NOT NULL")
    runs_df, metrics = materialize_with_metrics(
        matched_df.groupBy("feed", "uf_sigla", "run_day").agg(
            *aliased_exprs(n_new="sum(n_rows)", day="max(day)")
        ),
        first="coalesce(unix_date(min(run_day)), 0)",
        last="coalesce(unix_date(max(run_day)), 0)",
        n_runs="count(*)",
    )
    age_limits_sql = ", ".join(f"{quote(feed)}, {max_age_days[feed]}" for feed in feeds)
    mondays_sql = f"sequence(date_from_unix_date({metrics['first']}), date_from_unix_date({metrics['last']}), INTERVAL 7 DAYS)"
    date_spine_df = (
        state_map.filter(f"{metrics['n_runs']} > 0")
        .select("uf_sigla")
        .distinct()
        .selectExpr(
            f"explode(map({age_limits_sql})) AS (feed, max_age)",
            "uf_sigla",
            f"explode({mondays_sql}) AS run_day",
        )
    )
    latest_day_sql = (
        "max(day) OVER (PARTITION BY feed, uf_sigla ORDER BY run_day) AS newest_day"
    )
    return (
        date_spine_df.join(runs_df, ["feed", "uf_sigla", "run_day"], "left")
        .selectExpr(
            "feed",
            "uf_sigla",
            "run_day",
            "coalesce(n_new, 0) AS n_new",
            latest_day_sql,
            "max_age",
        )
        .selectExpr("*", "datediff(run_day, newest_day) AS age_days")
        .selectExpr("* EXCEPT (max_age)", "coalesce(age_days > max_age, true) AS stale")
    )


def superseded_loads(bronze_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Count each load's rows, its priced (municipality, product, week) keys and the keys superseded by a later load.

    A load is identified by file name and raw load time. It is flagged ``retracted`` if it has keys and all are superseded.
    ``resolved_df`` holds the rows of ``bronze_df`` with their municipality and their raw ``_ingested_at``.
    """
    load_keys = list(LINEAGE_COLUMNS)
    priced_df = resolved_df.filter(all_not_null(*PRICE_KEY, "preco_medio_revenda"))
    load_keys_sql = ", ".join(load_keys)
    window = f"PARTITION BY {', '.join(PRICE_KEY)} ORDER BY ingested_at DESC, {load_keys_sql}"
    latest_load_sql = f"max(ingested_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    is_duplicate_sql = " AND ".join(
        f"{column} <=> lag({column}) OVER ({window})" for column in load_keys
    )
    flag_exprs = aliased_exprs(
        superseded=f"ingested_at < {latest_load_sql}", repeated=is_duplicate_sql
    )
    count_exprs = aliased_exprs(n_keys="count(*)", n_superseded="count_if(superseded)")
    key_counts_df = (
        priced_df.select(*load_keys, *flag_exprs)
        .filter("NOT repeated")
        .groupBy(load_keys)
        .agg(*count_exprs)
    )
    row_counts_df = bronze_df.groupBy(load_keys).agg(*aliased_exprs(n_rows="count(*)"))
    loads_df = row_counts_df.join(key_counts_df, load_keys, "left").fillna(
        0, ["n_keys", "n_superseded"]
    )
    return loads_df.selectExpr("*", "n_keys > 0 AND n_superseded = n_keys AS retracted")


def _count_feed_arrivals(feed: str, bronze_df: DataFrame) -> DataFrame:
    """Count a feed's ingested rows, grouping by raw values first so each distinct combination is parsed once."""
    event_date = date_cell(
        "data_da_coleta" if "data_da_coleta" in bronze_df.columns else "data_final",
        day_first=True,
    )
    counts_df = bronze_df.groupBy("estado", event_date.source, "_ingested_at").agg(
        *aliased_exprs(n_rows="count(*)")
    )
    parsed_df = counts_df.select(
        "estado",
        "n_rows",
        *aliased_exprs(
            day=event_date.value_or_null, loaded=f"date({LOAD_TIME.value_or_null})"
        ),
    )
    run_exprs = aliased_exprs(feed=quote(feed), run_day="next_day(loaded, 'Monday')")
    return parsed_df.filter("day <= loaded").select(
        "estado", "n_rows", "day", *run_exprs
    )
