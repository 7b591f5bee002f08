"""Time series transformations for prices.

Windows here run over one row per date of a series, so their size is bounded by the date range, not by data volume.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.domain import ETHANOL, GASOLINE
from pumpwatch.functions.dates import month_start
from pumpwatch.functions.sql import all_not_null, aliased_exprs, quote, quote_all
from pumpwatch.functions.stats import exceeds_percent
from pumpwatch.operators.groups import top_k_per_group, with_previous_value
from pumpwatch.operators.staging import PRICE_KEY
from pumpwatch.runtime import materialize

SERIES_WINDOW = "PARTITION BY codigo_ibge, produto ORDER BY data_inicial"


def lookback_window(partition_by: str, start_days: int, end_days: int) -> str:
    """Build a range window from ``start_days`` to ``end_days`` before the current row, counted in calendar days."""
    frame = f"RANGE BETWEEN {start_days} PRECEDING AND {end_days} PRECEDING"
    return f"(PARTITION BY {partition_by} ORDER BY data_inicial {frame})"


def with_array_median(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Add the exact median of ``array_col`` as ``output_col``; it is null for an empty array.

    The median is wrapped in a generator to block predicate pushdown, which would otherwise sort the array again
    for each reference in a downstream filter.
    """
    median_sql = "(get(_sorted, int((size(_sorted) - 1) DIV 2)) + get(_sorted, int(size(_sorted) DIV 2))) * 0.5"
    sorted_array_df = df.withColumn("_sorted", F.sort_array(array_col))
    return sorted_array_df.selectExpr(
        "* EXCEPT (_sorted)", f"explode_outer(array({median_sql})) AS {output_col}"
    )


def national_price_trend(national_df: DataFrame) -> DataFrame:
    """Add week-over-week and year-over-year ratios and a four-week moving average to the national prices."""
    price_col = "preco_medio_brasil"
    four_week_window = lookback_window("produto", 21, 0)
    return national_df.filter(
        all_not_null("data_inicial", "produto", price_col)
    ).selectExpr(
        "data_inicial",
        "produto",
        price_col,
        f"try_divide({price_col}, max({price_col}) OVER {lookback_window('produto', 7, 7)}) AS week_ratio",
        f"try_divide({price_col}, max({price_col}) OVER {lookback_window('produto', 364, 364)}) AS year_ratio",
        f"avg({price_col}) OVER {four_week_window} AS moving_mean",
        f"int(count(*) OVER {four_week_window}) AS n_weeks",
    )


def price_jumps(
    current_df: DataFrame,
    history_days: int = 56,
    min_history: int = 4,
    threshold_pct: float = 10,
) -> DataFrame:
    """Return current prices that deviate from their series' trailing median by more than ``threshold_pct`` percent."""
    history_sql = f"collect_list(preco_medio_revenda) OVER {lookback_window('codigo_ibge, produto', history_days, 1)}"
    history_df = current_df.selectExpr(
        *PRICE_KEY, "preco_medio_revenda", f"{history_sql} AS history"
    )
    return (
        with_array_median(
            history_df.filter(f"size(history) >= {min_history}"), "history", "baseline"
        )
        .filter(
            f"baseline > 0 AND {exceeds_percent('abs(preco_medio_revenda - baseline)', 'baseline', threshold_pct)}"
        )
        .selectExpr(
            *PRICE_KEY,
            "preco_medio_revenda",
            "size(history) AS n_history",
            "CAST(baseline AS DECIMAL(11, 4)) AS baseline",
            "double(preco_medio_revenda) / double(baseline) AS price_ratio",
        )
    )


def forward_fill_weeks(current_df: DataFrame, max_weeks: int = 8) -> DataFrame:
    """Forward-fill gaps between observations with the last current price, for up to ``max_weeks``."""
    gap_days_sql = f"datediff(lead(data_inicial) OVER ({SERIES_WINDOW}), data_inicial)"
    return (
        current_df.selectExpr(
            *PRICE_KEY, "preco_medio_revenda", f"coalesce({gap_days_sql}, 1) AS gap"
        )
        .selectExpr(
            "*", f"explode(sequence(0, least(gap - 1, {7 * max_weeks}), 7)) AS age"
        )
        .selectExpr(
            "codigo_ibge",
            "produto",
            "date_add(data_inicial, age) AS data_inicial",
            "preco_medio_revenda",
            "data_inicial AS observed_week",
            "age > 0 AS is_filled",
        )
    )


def chained_price_index(current_df: DataFrame) -> DataFrame:
    """Compute a matched-sample index per product, chaining successive weeks using municipalities priced in both."""
    log_price_sql = "ln(double(preco_medio_revenda))"
    log_changes_df = current_df.filter("preco_medio_revenda > 0").selectExpr(
        "produto",
        "data_inicial",
        f"lag(data_inicial) OVER ({SERIES_WINDOW}) AS since",
        f"{log_price_sql} - lag({log_price_sql}) OVER ({SERIES_WINDOW}) AS change",
    )
    # No interval can start after the product's previous week, so only each week's shortest interval can match it.
    shortest_intervals_df = (
        log_changes_df.groupBy("produto", "data_inicial", "since")
        .agg(*aliased_exprs(n="count(*)", change="avg(change)"))
        .groupBy("produto", "data_inicial")
        .agg(*aliased_exprs(step="max(struct(since, n, change))"))
    )
    product_window = "(PARTITION BY produto ORDER BY data_inicial)"
    links_df = shortest_intervals_df.selectExpr(
        "*",
        f"IF(step.since = lag(data_inicial) OVER {product_window}, step, NULL) AS link",
    )
    return links_df.selectExpr(
        "produto",
        "data_inicial",
        "coalesce(link.n, 0) AS n_matched",
        "exp(coalesce(link.change, 0)) AS link_ratio",
        f"100 * exp(sum(coalesce(link.change, 0)) OVER {product_window}) AS price_index",
    )


def ethanol_parity(current_df: DataFrame, break_even: float = 0.7) -> DataFrame:
    """Compute the ethanol/gasoline price ratio per municipality and week. Ethanol is economical up to ``break_even``."""
    price_exprs = aliased_exprs(
        ethanol_price=f"max(IF(produto = {quote(ETHANOL)}, preco_medio_revenda, NULL))",
        gasoline_price=f"max(IF(produto = {quote(GASOLINE)}, preco_medio_revenda, NULL))",
    )
    return (
        current_df.filter(
            f"preco_medio_revenda > 0 AND produto IN ({quote_all([ETHANOL, GASOLINE])})"
        )
        .groupBy("codigo_ibge", "data_inicial")
        .agg(*price_exprs)
        .filter(all_not_null("ethanol_price", "gasoline_price"))
        .selectExpr(
            "*",
            "double(ethanol_price) / double(gasoline_price) AS price_ratio",
            f"ethanol_price <= {break_even} * gasoline_price AS ethanol_pays",
        )
    )


def price_revisions(resolved_df: DataFrame) -> DataFrame:
    """Return the price changes between consecutive loads of the same municipality, product and week."""
    versions_df = (
        resolved_df.filter(
            all_not_null(*PRICE_KEY, "preco_medio_revenda", "ingested_at")
        )
        .groupBy(*PRICE_KEY, "ingested_at")
        .agg(*aliased_exprs(price="max(preco_medio_revenda)"))
    )
    return (
        with_previous_value(
            versions_df,
            PRICE_KEY,
            "ingested_at",
            "date(ingested_at)",
            "struct(ingested_at, price)",
        )
        .filter("price <> previous.price")
        .selectExpr(
            *PRICE_KEY,
            "ingested_at AS revised_at",
            "previous.ingested_at AS previous_at",
            "previous.price AS old_price",
            "price AS new_price",
            "price - previous.price AS price_change",
        )
    )


def latest_price_snapshot(resolved_df: DataFrame) -> DataFrame:
    """Return the current prices and load times for the two latest weeks of each municipality and product."""
    weekly_df = (
        resolved_df.filter(all_not_null(*PRICE_KEY, "preco_medio_revenda"))
        .groupBy(*PRICE_KEY)
        .agg(
            *aliased_exprs(
                week="max(struct(data_inicial, ingested_at, preco_medio_revenda))"
            )
        )
    )
    return (
        top_k_per_group(weekly_df, ["codigo_ibge", "produto"], "data_inicial DESC", 2)
        .groupBy("codigo_ibge", "produto")
        .agg(
            *aliased_exprs(
                latest="max(week)", previous="max(IF(rank_no = 2, week, NULL))"
            )
        )
        .selectExpr(
            "codigo_ibge",
            "produto",
            "latest.data_inicial AS latest_week",
            "latest.preco_medio_revenda AS latest_price",
            "previous.data_inicial AS previous_week",
            "previous.preco_medio_revenda AS previous_price",
            "latest.preco_medio_revenda - previous.preco_medio_revenda AS price_change",
            "latest.ingested_at AS latest_load",
            "previous.ingested_at AS previous_load",
        )
    )


def merge_price_snapshots(*snapshots: DataFrame) -> DataFrame:
    """Merge ``snapshots`` into the ``latest_price_snapshot`` of their combined source rows.

    This is exact because a week dropped from one snapshot can never be among the latest two overall.
    """
    unpivot_sql = "stack(2, latest_week, latest_load, latest_price, previous_week, previous_load, previous_price)"
    combined_df = reduce(DataFrame.unionByName, snapshots)
    return latest_price_snapshot(
        combined_df.selectExpr(
            "codigo_ibge",
            "produto",
            f"{unpivot_sql} AS (data_inicial, ingested_at, preco_medio_revenda)",
        )
    )


def monthly_weekly_gap(
    weekly_df: DataFrame, monthly_df: DataFrame, tolerance_pct: float = 2
) -> DataFrame:
    """Reconcile the current prices of the weekly and monthly feeds per municipality, product and month."""
    keys = ["codigo_ibge", "produto", "month_start"]

    def aggregate_by_month(
        current_df: DataFrame, sum_col: str, count_col: str
    ) -> DataFrame:
        by_month = current_df.selectExpr(
            "*", f"{month_start('data_inicial')} AS month_start"
        ).groupBy(*keys)
        return by_month.agg(
            *aliased_exprs(
                **{sum_col: "sum(preco_medio_revenda)", count_col: "count(*)"}
            )
        )

    # Cross-multiply by the counts instead of dividing, so the comparison of means stays exact.
    exceeds_tolerance_sql = exceeds_percent(
        "abs(monthly_sum * n_weeks - weekly_sum * n_months)",
        "abs(weekly_sum) * n_months",
        tolerance_pct,
    )
    joined_df = aggregate_by_month(weekly_df, "weekly_sum", "n_weeks").join(
        aggregate_by_month(monthly_df, "monthly_sum", "n_months"), keys, "full"
    )
    return joined_df.selectExpr(
        *keys,
        "double(weekly_sum) / n_weeks AS weekly_price",
        "double(monthly_sum) / n_months AS monthly_price",
        "coalesce(n_weeks, 0) AS n_weeks",
        f"""CASE WHEN n_months IS NULL THEN 'weekly_only'
                 WHEN n_weeks IS NULL THEN 'monthly_only'
                 WHEN {exceeds_tolerance_sql} THEN 'differs'
                 ELSE 'agrees' END AS status""",
    )


def survey_coverage(resolved_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Count the municipalities surveyed per state and week, and those dropped since the previous week."""
    municipalities_df = (
        dimension_df.filter(all_not_null("uf_sigla", "codigo_ibge"))
        .select("uf_sigla", "codigo_ibge")
        .distinct()
    )
    survey_keys = ("codigo_ibge", "data_inicial")
    surveys_df = materialize(
        resolved_df.filter(all_not_null(*survey_keys)).select(*survey_keys).distinct()
    )
    survey_weeks = surveys_df.agg(F.collect_set("data_inicial")).scalar()
    # Each survey emits a surveyed row for its own week and a placeholder for the next, to detect dropouts.
    survey_counts_df = (
        surveys_df.selectExpr(
            "codigo_ibge",
            "stack(2, data_inicial, true, data_inicial + 7, false) AS (week, surveyed)",
        )
        .groupBy("codigo_ibge", "week")
        .agg(*aliased_exprs(surveyed="max(surveyed)"))
        .join(municipalities_df, "codigo_ibge")
        .groupBy("uf_sigla", "week")
        .agg(
            *aliased_exprs(
                n_surveyed="count_if(surveyed)", n_dropped="count_if(NOT surveyed)"
            )
        )
    )
    state_weeks_df = (
        municipalities_df.groupBy("uf_sigla")
        .agg(*aliased_exprs(n_registered="count(*)"))
        .withColumn("calendar", survey_weeks)
    )
    return (
        state_weeks_df.withColumn("week", F.explode("calendar"))
        .join(survey_counts_df, ["uf_sigla", "week"], "left")
        .selectExpr(
            "uf_sigla",
            "week AS data_inicial",
            "n_registered",
            "coalesce(n_surveyed, 0) AS n_surveyed",
            "coalesce(n_dropped, 0) AS n_dropped",
            "coalesce(n_surveyed, 0) / n_registered AS coverage",
        )
    )
