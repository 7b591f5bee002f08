"""Detect price outliers within each product and week."""

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.functions.stats import MEAN, SAMPLE_STDDEV, moments, round_half_away
from pumpwatch.operators.joins import lookup_join
from pumpwatch.operators.medians import Histogram
from pumpwatch.operators.staging import PRICE_KEY
from pumpwatch.runtime import materialize

PRODUCT_WEEK_KEY = ("produto", "data_inicial")
SCORED_COLUMNS = (
    "codigo_ibge",
    "nome_municipio_ibge",
    "uf_sigla",
    "produto",
    "data_inicial",
    "preco_medio_revenda",
)

# Upper quartile of the standard normal distribution; converts median absolute deviation (MAD) units to z-scores.
_MAD_TO_Z = 0.6745


def select_scorable_prices(resolved: DataFrame) -> DataFrame:
    """Select the z-score input columns from rows with a non-null municipality, product and week."""
    return resolved.filter(all_not_null(*PRICE_KEY)).select(*SCORED_COLUMNS)


def group_zscore(prices: DataFrame) -> DataFrame:
    """Compute z-scores against the national mean and sample standard deviation of each product and week.

    The statistics are aggregated and joined back, because a window would sort a whole product-week in one task.
    ``prices`` comes from ``select_scorable_prices`` and is read twice, so it should be a stored table or a checkpoint.
    """
    national_stats = (
        prices.groupBy(*PRODUCT_WEEK_KEY)
        .agg(*aliased_exprs(**moments("preco_medio_revenda")))
        .selectExpr(
            *PRODUCT_WEEK_KEY,
            f"{MEAN} AS media_produto_semana",
            f"{SAMPLE_STDDEV} AS desvio_produto_semana",
        )
    )
    z_score = round_half_away(
        "(preco_medio_revenda - media_produto_semana) / desvio_produto_semana", 3
    )
    return lookup_join(prices, national_stats, PRODUCT_WEEK_KEY).selectExpr(
        *SCORED_COLUMNS,
        "media_produto_semana",
        "desvio_produto_semana",
        f"IF(desvio_produto_semana > 0, {z_score}, NULL) AS z_score",
    )


def filter_anomalies(scores: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Return the ``group_zscore`` rows whose absolute rounded z-score is at least ``threshold``."""
    return scores.filter(f"abs(z_score) >= {threshold}")


def price_anomalies(scores: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Return the ``filter_anomalies`` rows sorted by descending absolute z-score."""
    return filter_anomalies(scores, threshold).orderBy(
        *aliased_exprs(closeness="-abs(z_score)")
    )


def anomaly_streaks(anomalies: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Find runs of consecutive weeks in which a municipality's price is anomalous in the same direction."""
    series_key = ("codigo_ibge", "produto", "direction")
    row_number = f"row_number() OVER (PARTITION BY {', '.join(series_key)}, dayofweek(data_inicial) ORDER BY data_inicial)"
    agg_exprs = aliased_exprs(
        first_week="min(data_inicial)",
        last_week="max(data_inicial)",
        n_weeks="int(count(*))",
        peak_z="max(peak_z)",
    )
    return (
        anomalies.selectExpr("*", "IF(z_score > 0, 'high', 'low') AS direction")
        .groupBy(*series_key, "data_inicial")
        .agg(*aliased_exprs(peak_z="max(abs(z_score))"))
        .selectExpr("*", f"unix_date(data_inicial) - 7 * {row_number} AS streak_id")
        .groupBy(*series_key, "streak_id")
        .agg(*agg_exprs)
        .filter(f"n_weeks >= {min_weeks}")
        .drop("streak_id")
    )


def robust_state_anomalies(
    current_prices: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Find price outliers within each state, product and week using the MAD-based modified z-score.

    The median and MAD are exact and come from one price histogram, so the price rows themselves are never sorted.
    """
    market_key = ("uf_sigla", *PRODUCT_WEEK_KEY)
    prices = materialize(
        current_prices.select(*PRICE_KEY, "uf_sigla", "preco_medio_revenda")
    )
    abs_deviations = Histogram.of(prices, market_key, "preco_medio_revenda").distances()
    mad_stats = abs_deviations.median(centre="max(centre)").filter("median > 0")
    scaled_deviation = f"{_MAD_TO_Z} * (preco_medio_revenda - centre)"
    return (
        lookup_join(prices, mad_stats, market_key)
        .filter(f"abs({scaled_deviation}) > {threshold} * median")
        .selectExpr(
            *prices.columns,
            "double(centre) AS median_price",
            "double(median) AS mad",
            f"double({scaled_deviation}) / double(median) AS robust_z",
        )
    )
