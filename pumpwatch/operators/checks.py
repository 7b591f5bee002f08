"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from pumpwatch.domain import BOTTLED_GAS
from pumpwatch.functions.sql import all_not_null, aliased_exprs, quote, quote_all
from pumpwatch.functions.stats import exceeds_percent
from pumpwatch.operators.joins import lookup_join
from pumpwatch.operators.places import NAME_KEY, MunicipalityResolver
from pumpwatch.runtime import materialize

MAX_UNRESOLVED_PERCENT = 2

# Plausible price ranges (inclusive). Bottled gas is priced per cylinder and other products per litre.
BOTTLED_GAS_PRICE_RANGE = (40, 200)
PUMP_PRICE_RANGE = (0, 20)

# Predicates that flag an internally inconsistent weekly survey row. A predicate that evaluates to null passes.
CONSISTENCY_RULES = {
    "period": "datediff(data_final, data_inicial) <> 6",
    "below_minimum": "preco_medio_revenda < preco_minimo_revenda",
    "above_maximum": "preco_medio_revenda > preco_maximo_revenda",
    "deviation": "desvio_padrao_revenda < 0",
    "stations": "numero_postos_pesquisados < 1",
    "coefficient": (
        "preco_medio_revenda > 0 AND "
        "abs(coef_variacao_revenda * preco_medio_revenda - desvio_padrao_revenda) > 0.001 * preco_medio_revenda"
    ),
}

_GRAIN = ("data_inicial", "uf_sigla", "nome_municipio_normalizado", "produto")


def tag_violations(
    rows: DataFrame, rules: Mapping[str, str], tag_column: str
) -> DataFrame:
    """Return one row per input row and matching SQL rule in a single scan, with the rule name in ``tag_column``."""
    any_violation = " OR ".join(f"({rule})" for rule in rules.values())
    tag_exprs = ", ".join(
        f"IF({rule}, {quote(name)}, NULL)" for name, rule in rules.items()
    )
    return (
        rows.filter(any_violation)
        .selectExpr("*", f"explode(array({tag_exprs})) AS {tag_column}")
        .filter(f"{tag_column} IS NOT NULL")
    )


def not_in(column: str, accepted: Iterable[str]) -> str:
    """Return a SQL predicate that flags values not in ``accepted``. Nulls are not flagged."""
    return f"{column} NOT IN ({quote_all(accepted)})"


def is_implausible_price() -> str:
    """Return a SQL predicate that flags mean prices outside their product's range. A null product or price passes."""
    out_of_range = "preco_medio_revenda NOT BETWEEN {} AND {}".format
    range_check = f"IF(produto = {quote(BOTTLED_GAS)}, {out_of_range(*BOTTLED_GAS_PRICE_RANGE)}, {out_of_range(*PUMP_PRICE_RANGE)})"
    return f"produto IS NOT NULL AND {range_check}"


def check_unique(rows: DataFrame, *columns: str) -> DataFrame:
    """Return each duplicate key with its ``n_records``. Rows with a null in any key column are ignored."""
    counts = (
        rows.filter(all_not_null(*columns))
        .groupBy(*columns)
        .agg(*aliased_exprs(n_records="count(*)"))
    )
    return counts.filter("n_records > 1")


def check_accepted_values(
    rows: DataFrame, column: str, accepted: Iterable[str]
) -> DataFrame:
    """Return each value of ``column`` that is not in ``accepted`` as ``bad_value``, with its ``n_records``."""
    return (
        rows.filter(not_in(column, accepted))
        .groupBy(*aliased_exprs(bad_value=column))
        .agg(*aliased_exprs(n_records="count(*)"))
    )


def check_price_range(typed_prices: DataFrame) -> DataFrame:
    """Return the rows whose mean price is outside the plausible range for their product."""
    return typed_prices.filter(is_implausible_price())


def check_match_rate(
    resolved: DataFrame, max_percent: float = MAX_UNRESOLVED_PERCENT
) -> DataFrame:
    """Return one row of counts if more than ``max_percent`` of the rows have no matched municipality."""
    counts = resolved.agg(
        *aliased_exprs(total="count(*)", nao_resolvidos="count_if(codigo_ibge IS NULL)")
    )
    return counts.filter(exceeds_percent("nao_resolvidos", "total", max_percent))


def check_price_grain(typed_prices: DataFrame) -> DataFrame:
    """Return duplicate (week, location, product) keys with their distinct file, load and price counts.

    Each distinct count shuffles another copy of every row, so rows are first filtered to those with a duplicate key hash.
    """
    with_key_hash = typed_prices.filter(all_not_null(*_GRAIN)).selectExpr(
        *_GRAIN,
        "_source_file",
        "ingested_at",
        "preco_medio_revenda",
        f"xxhash64({', '.join(_GRAIN)}) AS key_hash",
    )
    rows = materialize(with_key_hash)
    duplicate_candidates = lookup_join(
        rows,
        check_unique(rows, "key_hash").drop("n_records"),
        ["key_hash"],
        "left_semi",
    )
    agg_exprs = aliased_exprs(
        n_records="count(*)",
        n_files="count(DISTINCT _source_file)",
        n_loads="count(DISTINCT ingested_at)",
        n_prices="count(DISTINCT preco_medio_revenda)",
    )
    return duplicate_candidates.groupBy(*_GRAIN).agg(*agg_exprs).filter("n_records > 1")


def check_price_consistency(typed_prices: DataFrame) -> DataFrame:
    """Return one row per survey row and violated consistency rule."""
    violations = tag_violations(typed_prices, CONSISTENCY_RULES, "broken_rule")
    return violations.select(
        "broken_rule", *_GRAIN, "preco_medio_revenda", "_source_file", "ingested_at"
    )


def load_quality(
    typed_prices: DataFrame, resolver: MunicipalityResolver, late_after_days: int = 14
) -> DataFrame:
    """Count unresolved, out-of-range and late-arriving rows per UTC ingestion date, and add an ``alert`` flag.

    Rows are flagged before matching, so a join to a large registry shuffles two booleans instead of the source columns.
    """
    flagged = typed_prices.selectExpr(
        *NAME_KEY,
        "date(ingested_at) AS load_day",
        f"{is_implausible_price()} AS is_implausible",
        f"datediff(date(ingested_at), data_final) > {late_after_days} AS is_late",
    )
    agg_exprs = aliased_exprs(
        n_rows="count(*)",
        n_unresolved="count_if(municipio_nao_resolvido)",
        n_out_of_range="count_if(is_implausible)",
        n_late="count_if(is_late)",
    )
    daily_counts = resolver.resolve(flagged).groupBy("load_day").agg(*agg_exprs)
    return daily_counts.selectExpr(
        "*",
        f"{exceeds_percent('n_unresolved', 'n_rows', MAX_UNRESOLVED_PERCENT)} AS alert",
    )
