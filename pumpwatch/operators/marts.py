"""Gold-layer price marts built from resolved survey rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pumpwatch.functions.dates import month_start
from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.functions.stats import MEAN, SAMPLE_STDDEV, merged_moments, moments
from pumpwatch.functions.text import match_key
from pumpwatch.operators.groups import top_k_with_totals
from pumpwatch.operators.places import filter_resolved
from pumpwatch.operators.staging import WHOLESALE_KEY

STATE_WEEK_KEY = ("data_inicial", "data_final", "uf_sigla", "produto")

_STATE_METRICS = (
    "preco_medio_uf",
    "preco_minimo_uf",
    "preco_maximo_uf",
    "desvio_padrao_uf",
    "n_municipios",
)
STATE_WEEK_COLUMNS = (*STATE_WEEK_KEY, *_STATE_METRICS)

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def aggregate_state_totals(
    resolved_df: DataFrame, keys: Sequence[str] = STATE_WEEK_KEY, **extra_aggs: str
) -> DataFrame:
    """Compute the state mart's metrics per group, along with their exact underlying sums and any ``extra_aggs``."""
    agg_exprs = aliased_exprs(
        **moments("preco_medio_revenda"),
        preco_minimo_uf="min(preco_minimo_revenda)",
        preco_maximo_uf="max(preco_maximo_revenda)",
        n_municipios="count(*)",
        **extra_aggs,
    )
    return _with_mean_and_stddev(
        filter_resolved(resolved_df).groupBy(*keys).agg(*agg_exprs)
    )


def merge_state_totals(totals_df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Merge per-batch ``aggregate_state_totals`` results. Equivalent to aggregating all their rows in one pass."""
    agg_exprs = aliased_exprs(
        **merged_moments(),
        preco_minimo_uf="min(preco_minimo_uf)",
        preco_maximo_uf="max(preco_maximo_uf)",
        n_municipios="sum(n_municipios)",
        **extra_aggs,
    )
    return _with_mean_and_stddev(totals_df.groupBy(*STATE_WEEK_KEY).agg(*agg_exprs))


def state_weekly_prices(resolved_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean, min, max and stddev by week, state and product. ``n_municipios`` is a row count."""
    return aggregate_state_totals(resolved_df).select(*STATE_WEEK_COLUMNS)


def monthly_state_prices(resolved_df: DataFrame) -> DataFrame:
    """The figures of ``state_weekly_prices`` by calendar month, for rows with a product and a date."""
    keys = ("month_start", "uf_sigla", "produto")
    return aggregate_state_totals(_with_month_start(resolved_df), keys).select(
        *keys, *_STATE_METRICS
    )


def national_prices(resolved_df: DataFrame) -> DataFrame:
    """Compute the mean, min and max by week and product. The mean is over municipal rows, not over state means."""
    agg_exprs = aliased_exprs(
        preco_medio_brasil="CAST(try_divide(sum(preco_medio_revenda), count(preco_medio_revenda)) AS DOUBLE)",
        preco_minimo_brasil="min(preco_minimo_revenda)",
        preco_maximo_brasil="max(preco_maximo_revenda)",
    )
    return (
        filter_resolved(resolved_df).groupBy("data_inicial", "produto").agg(*agg_exprs)
    )


def national_price_series(resolved_df: DataFrame) -> DataFrame:
    """Return ``national_prices`` sorted for charting: by week, then product, nulls last."""
    return _sort_by_week_and_product(national_prices(resolved_df))


def national_series_from_totals(totals_df: DataFrame) -> DataFrame:
    """Derive ``national_price_series`` from the exact sums in ``aggregate_state_totals``, without rescanning prices."""
    agg_exprs = aliased_exprs(
        preco_medio_brasil="CAST(try_divide(CAST(sum(price_sum) AS DECIMAL(20, 3)), sum(n_prices)) AS DOUBLE)",
        preco_minimo_brasil="min(preco_minimo_uf)",
        preco_maximo_brasil="max(preco_maximo_uf)",
    )
    return _sort_by_week_and_product(
        totals_df.groupBy("data_inicial", "produto").agg(*agg_exprs)
    )


def diff_state_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two ``aggregate_state_totals`` results, labeling groups 'added', 'removed', 'unchanged' or 'restated'."""
    metrics_sql = "struct(preco_medio_uf AS price, n_municipios AS n_rows, price_sum, n_prices) AS {}".format
    join_key_sql = f"struct({', '.join(STATE_WEEK_KEY)}) AS key"
    same_mean_sql = "coalesce(a.price_sum * b.n_prices = b.price_sum * a.n_prices, a.n_prices = b.n_prices)"
    joined_df = old_df.selectExpr(join_key_sql, metrics_sql("a")).join(
        new_df.selectExpr(join_key_sql, metrics_sql("b")), "key", "full"
    )
    return joined_df.selectExpr(
        "key.*",
        "a.price AS price_then",
        "b.price AS price_now",
        "coalesce(a.n_rows, 0) AS rows_then",
        "coalesce(b.n_rows, 0) AS rows_now",
        f"""CASE WHEN a IS NULL THEN 'added' WHEN b IS NULL THEN 'removed'
                 WHEN a.n_rows = b.n_rows AND {same_mean_sql} THEN 'unchanged' ELSE 'restated' END AS change_kind""",
    )


def price_dispersion(resolved_df: DataFrame) -> DataFrame:
    """Compute each row's coefficient of variation to 4 decimal places; null unless its mean price is positive."""
    cv_sql = "CAST(round(desvio_padrao_revenda / preco_medio_revenda, 4) AS DOUBLE)"
    return filter_resolved(resolved_df).selectExpr(
        "codigo_ibge",
        "nome_municipio_ibge",
        "uf_sigla",
        "produto",
        "data_inicial",
        "preco_medio_revenda",
        "desvio_padrao_revenda",
        f"IF(preco_medio_revenda > 0, {cv_sql}, NULL) AS coeficiente_variacao",
    )


def rank_by_dispersion(dispersion_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` municipalities per product and week, ranked by their maximum coefficient of variation."""
    keys = ("produto", "data_inicial")
    candidates_df = (
        dispersion_df.filter(
            f"{all_not_null(*keys, 'desvio_padrao_revenda')} AND preco_medio_revenda > 0"
        )
        .groupBy(*keys, "codigo_ibge")
        .agg(*aliased_exprs(coeficiente_variacao="max(coeficiente_variacao)"))
    )
    order_by = "coeficiente_variacao DESC, codigo_ibge"
    ranked_df = top_k_with_totals(
        candidates_df, keys, order_by, k, n_ranked="count(coeficiente_variacao)"
    )
    return ranked_df.select(
        *keys, "rank_no", "codigo_ibge", "coeficiente_variacao", "n_ranked"
    )


def retail_margin(totals_df: DataFrame, wholesale_df: DataFrame) -> DataFrame:
    """Compute the absolute and fractional margin of the retail means in ``aggregate_state_totals`` over wholesale."""
    retail_df = totals_df.selectExpr(
        *WHOLESALE_KEY,
        "CAST(try_divide(price_sum, n_prices) AS DECIMAL(10, 3)) AS preco_medio_revenda",
    )
    margin_sql = (
        "try_cast(preco_medio_revenda - preco_medio_distribuicao AS DECIMAL(10, 3))"
    )
    return retail_df.join(
        wholesale_df.select(*WHOLESALE_KEY, "preco_medio_distribuicao"),
        list(WHOLESALE_KEY),
    ).selectExpr(
        "*",
        f"{margin_sql} AS margem_absoluta",
        f"CAST(round(try_divide({margin_sql}, preco_medio_distribuicao), 4) AS DOUBLE) AS margem_percentual",
    )


def weighted_price_rollup(resolved_df: DataFrame) -> DataFrame:
    """Compute monthly prices weighted by stations surveyed, at state, region and national level.

    Rows are pre-aggregated once at the finest grain; only those sums are normalized and rolled up.
    """
    base_keys = ["month_start", "produto"]
    state_keys = [*base_keys, "regiao", "uf_sigla"]
    sum_exprs = aliased_exprs(
        n_rows="count(*)",
        n_visits="sum(numero_postos_pesquisados)",
        spend="sum(preco_medio_revenda * numero_postos_pesquisados)",
    )
    rollup_exprs = aliased_exprs(
        geo_level="CASE grouping_id() WHEN 0 THEN 'state' WHEN 1 THEN 'region' ELSE 'nation' END",
        n_rows="sum(n_rows)",
        n_visits="sum(n_visits)",
        weighted_price="CAST(sum(spend) AS DOUBLE) / sum(n_visits)",
    )
    return (
        _with_month_start(filter_resolved(resolved_df))
        .filter("preco_medio_revenda IS NOT NULL AND numero_postos_pesquisados > 0")
        .groupBy(*state_keys)
        .agg(*sum_exprs)
        .selectExpr("* EXCEPT (regiao)", f"{match_key('regiao')} AS regiao")
        .groupingSets([state_keys, [*base_keys, "regiao"], base_keys], *state_keys)
        .agg(*rollup_exprs)
        .select(
            *base_keys,
            "geo_level",
            "regiao",
            "uf_sigla",
            "n_rows",
            "n_visits",
            "weighted_price",
        )
    )


def approx_price_quantiles(
    resolved_df: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate monthly price percentiles by state and nationwide (null state), using mergeable sketches."""
    keys = ["produto", "month_start", "uf_sigla"]
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    quantiles_sql = f"percentile_approx(preco_medio_revenda, array({probabilities}), {round(1 / rank_error)})"
    return (
        _with_month_start(filter_resolved(resolved_df))
        .filter("preco_medio_revenda IS NOT NULL")
        .groupingSets([keys, keys[:2]], *keys)
        .agg(*aliased_exprs(n_prices="count(*)", quantiles=quantiles_sql))
        .selectExpr(
            *keys,
            "n_prices",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)),
        )
    )


def _sort_by_week_and_product(df: DataFrame) -> DataFrame:
    return df.orderBy(df.data_inicial.asc_nulls_last(), df.produto.asc_nulls_last())


def _with_month_start(df: DataFrame) -> DataFrame:
    valid_df = df.filter(all_not_null("produto", "data_inicial"))
    return valid_df.selectExpr("*", f"{month_start('data_inicial')} AS month_start")


def _with_mean_and_stddev(totals_df: DataFrame) -> DataFrame:
    return totals_df.selectExpr(
        "*", f"{MEAN} AS preco_medio_uf", f"{SAMPLE_STDDEV} AS desvio_padrao_uf"
    )
