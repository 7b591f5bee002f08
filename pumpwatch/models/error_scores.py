"""Unsupervised anomaly scoring to detect likely recording errors.

Each row gets several signals that are near 0 for valid data. Signal scales are estimated from the data per
product, so each product is scored relative to its own volatility. A row's score is the negative log-likelihood
of its signals under Cauchy distributions with those scales. The heavy tails prevent one large signal from
outweighing several that agree.
"""

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.operators.joins import lookup_join, salted_join
from pumpwatch.operators.medians import Histogram
from pumpwatch.operators.series import SERIES_WINDOW, with_array_median
from pumpwatch.operators.staging import PRICE_KEY
from pumpwatch.runtime import materialize, materialize_step

_OUTPUT_COLUMNS = (
    "codigo_ibge",
    "uf_sigla",
    "nome_municipio_raw",
    "produto",
    "data_inicial",
    "data_final",
    "preco_medio_revenda",
    "preco_minimo_revenda",
    "preco_maximo_revenda",
    "desvio_padrao_revenda",
    "_source_file",
    "ingested_at",
)
_STATE_WEEK_KEY = ("uf_sigla", "produto", "data_inicial")

# Each signal's scale is this quantile of its values, with a floor to allow for rounding error.
_SCALE_QUANTILE = 0.9
_MIN_SCALE = 0.005

# Per-product scales are shrunk toward the pooled scales, which carry the weight of this many rows.
_POOLED_WEIGHT = 100


def _relative_difference(value: str, expected: str) -> str:
    """Build SQL for a relative difference that stays between 0 and 1 even for zero and negative prices."""
    a, b = f"double({value})", f"double({expected})"
    return f"coalesce(try_divide(abs({a} - {b}), abs({a}) + abs({b})), 0)"


_CLAMPED_MEAN_PRICE = (
    "least(greatest(preco_medio_revenda, preco_minimo_revenda), preco_maximo_revenda)"
)
_COEFFICIENT_OF_VARIATION = (
    "try_divide(double(desvio_padrao_revenda), preco_medio_revenda)"
)
_HAS_INVALID_VALUES = """preco_medio_revenda <= 0 OR preco_minimo_revenda > preco_maximo_revenda OR desvio_padrao_revenda < 0
                 OR numero_postos_pesquisados < 1"""
_OWN_SIGNALS = {
    "outside_own_range": _relative_difference(
        "preco_medio_revenda", _CLAMPED_MEAN_PRICE
    ),
    "wide_range": _relative_difference("preco_maximo_revenda", "preco_minimo_revenda"),
    "coefficient": _relative_difference(
        "1 + coef_variacao_revenda", f"1 + {_COEFFICIENT_OF_VARIATION}"
    ),
    "period": _relative_difference("datediff(data_final, data_inicial)", "6"),
    "impossible_figure": f"IF({_HAS_INVALID_VALUES}, 1D, 0D)",
}
_PEER_SIGNALS = {
    "own_history": _relative_difference("preco_medio_revenda", "usual_price"),
    "state_prices": _relative_difference("preco_medio_revenda", "state_price"),
}
SIGNALS = (*_OWN_SIGNALS, *_PEER_SIGNALS)


def error_scores(resolved_prices: DataFrame) -> DataFrame:
    """Score every row with a non-null product and price, including rows with an unresolved municipality.

    Adds the reference prices ``usual_price`` and ``state_price``, ``error_score``, ``main_reason`` (the top
    contributor among ``SIGNALS``) and ``review_rank`` (1 for the highest score; ties share a rank).
    """
    signals = materialize_step(_compute_signals(resolved_prices))
    score_exprs = {name: f"log1p(pow({name} / {name}_scale, 2))" for name in SIGNALS}
    reason_structs = ", ".join(
        f"named_struct('surprise', {sql}, 'name', '{name}')"
        for name, sql in score_exprs.items()
    )
    scored = lookup_join(signals, fit_scales(signals), ["produto"]).selectExpr(
        *_OUTPUT_COLUMNS,
        "usual_price",
        "state_price",
        f"rint(100 * ({' + '.join(score_exprs.values())})) / 100 AS error_score",
        f"greatest({reason_structs}).name AS main_reason",
    )
    return lookup_join(scored, _rank_scores(scored), ["error_score"], "left").select(
        *scored.columns, "review_rank"
    )


def fit_scales(signals: DataFrame) -> DataFrame:
    """Estimate each signal's scale per product, with more shrinkage toward the pooled scale for smaller samples.

    Signals are binned into thousandths, so each quantile is deterministic and needs at most 1,001 bins.
    """
    bin_exprs = ", ".join(f"int(1000 * {name})" for name in SIGNALS)
    binned = signals.selectExpr(
        "produto", f"posexplode(array({bin_exprs})) AS (signal, value)"
    )
    counts = materialize(
        binned.groupBy("produto", "signal", "value").agg(*aliased_exprs(n="count(*)"))
    )
    format_quantile = (
        f"percentile(value, {_SCALE_QUANTILE}, n) FILTER (WHERE signal = {{}})".format
    )
    scale_exprs = [
        f"greatest({format_quantile(signal)} / 1000, {_MIN_SCALE})"
        for signal in range(len(SIGNALS))
    ]
    n_rows = "sum(IF(signal = 0, n, 0))"
    shrinkage_exprs = {
        f"{name}_scale": f"({n_rows} * {product_scale} + {_POOLED_WEIGHT * pooled_scale!r}D) / ({n_rows} + {_POOLED_WEIGHT})"
        for name, product_scale, pooled_scale in zip(
            SIGNALS, scale_exprs, counts.selectExpr(*scale_exprs).first()
        )
    }
    return counts.groupBy("produto").agg(*aliased_exprs(**shrinkage_exprs))


def _compute_signals(resolved_prices: DataFrame) -> DataFrame:
    non_null_prices = resolved_prices.filter(
        all_not_null("produto", "preco_medio_revenda")
    )
    prices = materialize_step(
        non_null_prices.select(*_OUTPUT_COLUMNS, *aliased_exprs(**_OWN_SIGNALS))
    )
    agg_exprs = aliased_exprs(
        price="double(avg(preco_medio_revenda))", n_rows="count(*)"
    )
    # Keys are mostly unique, so map-side aggregation would fill memory without reducing the shuffle.
    weekly_prices = materialize_step(
        prices.repartition("codigo_ibge", "produto").groupBy(*PRICE_KEY).agg(*agg_exprs)
    )
    with_state = lookup_join(
        prices, _state_median_prices(prices), _STATE_WEEK_KEY, "left"
    )
    joined = salted_join(
        with_state,
        _rolling_median_prices(weekly_prices),
        PRICE_KEY,
        "left",
        key_counts=weekly_prices,
    )
    return joined.select("*", *aliased_exprs(**_PEER_SIGNALS))


def _rolling_median_prices(weekly_prices: DataFrame) -> DataFrame:
    """Compute the median price per municipality and product over +/- four weeks, excluding the current week."""
    window_prices_expr = " || ".join(
        f"collect_list(price) OVER ({SERIES_WINDOW} RANGE BETWEEN {frame})"
        for frame in ("28 PRECEDING AND 1 PRECEDING", "1 FOLLOWING AND 28 FOLLOWING")
    )
    windowed = weekly_prices.filter(all_not_null(*PRICE_KEY)).selectExpr(
        *PRICE_KEY, f"{window_prices_expr} AS around"
    )
    return with_array_median(windowed, "around", "usual_price").drop("around")


def _state_median_prices(prices: DataFrame) -> DataFrame:
    medians = Histogram.of(prices, _STATE_WEEK_KEY, "preco_medio_revenda").median()
    return medians.selectExpr(*_STATE_WEEK_KEY, "double(median) AS state_price")


def _rank_scores(scored: DataFrame) -> DataFrame:
    """Rank distinct scores in descending order. They are below 100 with two decimals, so they fit in one partition."""
    n_higher = "sum(count(*)) OVER (ORDER BY error_score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return scored.groupBy("error_score").agg(
        *aliased_exprs(review_rank=f"1 + coalesce({n_higher}, 0)")
    )
