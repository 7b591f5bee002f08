"""Station-level price analyses. A market is one municipality, product and week, and may be very large."""

from pyspark.sql import DataFrame

from pumpwatch.functions.dates import month_start
from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.functions.stats import MEAN, SAMPLE_STDDEV, weighted_moments
from pumpwatch.operators.groups import max_row_per_group, top_k_with_totals
from pumpwatch.operators.joins import lookup_join
from pumpwatch.operators.medians import Histogram
from pumpwatch.operators.staging import PRICE_KEY as MARKET
from pumpwatch.operators.staging import QUOTE_KEY
from pumpwatch.runtime import materialize

# Each window partition holds one station's quotes in a market, so at most seven rows.
_STATION_MARKET_WINDOW = f"PARTITION BY posto_id, {', '.join(MARKET)}"


def station_weekly_summary(quotes: DataFrame, current_prices: DataFrame) -> DataFrame:
    """Recompute each market's survey statistics from its quotes and join the published mean from ``current_prices``."""
    is_first_quote = (
        f"row_number() OVER ({_STATION_MARKET_WINDOW} ORDER BY data_coleta) = 1"
    )
    flagged_quotes = quotes.selectExpr("*", f"{is_first_quote} AS first_visit")
    summary = Histogram.of(
        flagged_quotes, MARKET, "valor_venda", n_stations="count_if(first_visit)"
    ).median(
        **weighted_moments("value", "weight"),
        n_stations="sum(n_stations)",
        min_price="min(value)",
        max_price="max(value)",
    )
    published = current_prices.selectExpr(
        *MARKET, "preco_medio_revenda AS published_price"
    )
    return summary.join(published, list(MARKET), "left").selectExpr(
        *MARKET,
        "n_prices AS n_quotes",
        "n_stations",
        f"{MEAN} AS mean_price",
        "double(median) AS median_price",
        f"{SAMPLE_STDDEV} AS stddev_price",
        "min_price",
        "max_price",
        "published_price",
        f"IF(published_price > 0, {MEAN} / published_price, NULL) AS price_ratio",
    )


def cheapest_stations(quotes: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each market's cheapest stations by latest quote, with the saving relative to the most expensive."""
    latest_quotes = max_row_per_group(quotes, [*MARKET, "posto_id"], ["data_coleta"])
    station_prices = materialize(
        latest_quotes.select(*MARKET, "posto_id", "bandeira", "valor_venda")
    )
    ranked = top_k_with_totals(
        station_prices,
        MARKET,
        "valor_venda, posto_id",
        top_k,
        dearest="max(valor_venda)",
        n_stations="count(*)",
    )
    return ranked.selectExpr(
        *MARKET,
        "rank_no",
        "posto_id",
        "bandeira",
        "valor_venda",
        "CAST(dearest - valor_venda AS DECIMAL(10, 3)) AS saving",
        "n_stations",
    )


def brand_premium(quotes: DataFrame) -> DataFrame:
    """Compute each brand's mean price relative to the other stations in its markets, by state and product.

    The competitor mean is derived from the market totals minus the station's own, which avoids pairing quotes.
    """
    quotes_with_totals = materialize(
        quotes.selectExpr(
            *MARKET,
            "posto_id",
            "uf_sigla",
            "bandeira",
            "valor_venda",
            f"sum(valor_venda) OVER ({_STATION_MARKET_WINDOW}) AS own_sum",
            f"count(*) OVER ({_STATION_MARKET_WINDOW}) AS n_own",
        )
    )
    market_totals = quotes_with_totals.groupBy(*MARKET).agg(
        *aliased_exprs(market_sum="sum(valor_venda)", n_market="count(*)")
    )
    relative_price = (
        "double(valor_venda) * (n_market - n_own) / double(market_sum - own_sum)"
    )
    brand_key = ("uf_sigla", "produto", "bandeira")
    return (
        lookup_join(
            quotes_with_totals.filter("bandeira IS NOT NULL"), market_totals, MARKET
        )
        .filter("n_market > n_own")
        .groupBy(*brand_key, "posto_id")
        .agg(*aliased_exprs(n="count(*)", relative_sum=f"sum({relative_price})"))
        .groupBy(*brand_key)
        .agg(
            *aliased_exprs(
                n_quotes="sum(n)",
                n_stations="count(*)",
                relative_price="sum(relative_sum) / sum(n)",
            )
        )
    )


def station_margin_asof(
    quotes: DataFrame, wholesale: DataFrame, max_age_days: int = 28
) -> DataFrame:
    """Compute each quote's margin over its state's wholesale price as of the quote date.

    Each wholesale price is exploded to one row per day of its validity period, which turns the as-of join into an
    equi-join and avoids sorting the quotes.
    """
    next_start_date = (
        "lead(data_inicial) OVER (PARTITION BY uf_sigla, produto ORDER BY data_inicial)"
    )
    validity_periods = wholesale.selectExpr(
        "*", f"least({next_start_date} - 1, data_inicial + {max_age_days}) AS last_day"
    )
    daily_wholesale = validity_periods.selectExpr(
        "uf_sigla",
        "produto",
        "explode(sequence(data_inicial, last_day)) AS data_coleta",
        "data_inicial AS wholesale_week",
        "preco_medio_distribuicao",
    )
    return lookup_join(
        quotes, daily_wholesale, ["uf_sigla", "produto", "data_coleta"], "left"
    ).selectExpr(
        *QUOTE_KEY,
        "uf_sigla",
        "valor_venda",
        "wholesale_week",
        "preco_medio_distribuicao",
        "valor_venda - preco_medio_distribuicao AS margem_absoluta",
    )


def approx_station_counts(quotes: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct stations by state and month, with totals (null keys) merged from the same HLL sketches."""
    return (
        quotes.groupBy(
            "uf_sigla", *aliased_exprs(month_start=month_start("data_coleta"))
        )
        .agg(
            *aliased_exprs(
                n_quotes="count(*)", stations=f"hll_sketch_agg(posto_id, {sketch_bits})"
            )
        )
        .cube("uf_sigla", "month_start")
        .agg(
            *aliased_exprs(
                n_quotes="sum(n_quotes)",
                approx_stations="hll_sketch_estimate(hll_union_agg(stations))",
            )
        )
    )
