"""Bronze to silver: strict parsing of the four price feeds and reporting of their rejected rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.cells import (
    Cell,
    all_cells_valid,
    date_cell,
    decimal_cell,
    integer_cell,
    timestamp_cell,
)
from pumpwatch.functions.dates import week_start
from pumpwatch.functions.sql import all_not_null, aliased_exprs, quote
from pumpwatch.functions.text import normalize_label, match_key, trim
from pumpwatch.operators.groups import max_row_per_group
from pumpwatch.operators.places import (
    NAME_KEY,
    MunicipalityResolver,
    StateLookup,
    filter_resolved,
)
from pumpwatch.runtime import observe_row_count

PRICE_KEY = ("codigo_ibge", "produto", "data_inicial")
WHOLESALE_KEY = ("data_inicial", "uf_sigla", "produto")
QUOTE_KEY = ("posto_id", "produto", "data_coleta")

OUTCOME_COLUMNS = ("is_rejected", "raw_row")
UNPARSEABLE_ROW_MESSAGE = "Unreadable price row in"

LOAD_TIME = timestamp_cell("_ingested_at")
_WHOLESALE_CELLS = {
    "data_inicial": date_cell("data_inicial"),
    "preco_medio_distribuicao": decimal_cell("preco_medio_distribuicao"),
    "ingested_at": LOAD_TIME,
}
_STATION_CELLS = {
    "data_coleta": date_cell("data_da_coleta", day_first=True),
    "valor_venda": decimal_cell("valor_de_venda", comma=True),
    "ingested_at": LOAD_TIME,
}


def typed_prices(
    bronze: DataFrame,
    states: StateLookup,
    strict: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse and standardize the weekly or monthly survey and attach the state code.

    Rows with an unparseable date, timestamp or number are dropped (see ``rejected_prices``); with ``strict``,
    they fail the job on evaluation instead. An unparseable margin or coefficient just becomes null. The ``carry``
    columns are passed through unchanged.
    """
    is_valid = _is_parseable_sql(localized=False)
    if strict:
        is_valid = f"IF({is_valid}, true, raise_error(concat('{UNPARSEABLE_ROW_MESSAGE} ', _source_file)))"
    return _cast_survey_columns(
        bronze.filter(is_valid), states, localized=False, carry=carry
    )


def parse_and_flag_prices(bronze: DataFrame, states: StateLookup) -> DataFrame:
    """Parse and flag rows in one pass, returning the ``typed_prices`` columns, the raw ``_ingested_at`` and the
    ``OUTCOME_COLUMNS``. Rows flagged ``is_rejected`` have their raw values in ``raw_row`` and nulls elsewhere.
    """
    flagged = bronze.selectExpr(
        "*", f"NOT ({_is_parseable_sql(localized=False)}) AS is_rejected"
    )
    masked = flagged.selectExpr(
        *(f"IF(is_rejected, NULL, {column}) AS {column}" for column in bronze.columns),
        "is_rejected",
        f"IF(is_rejected, struct({', '.join(bronze.columns)}), NULL) AS raw_row",
    )
    carry = ["_ingested_at", *OUTCOME_COLUMNS]
    return _cast_survey_columns(
        observe_row_count(masked, "rows_judged"), states, localized=False, carry=carry
    )


def name_counts(bronze: DataFrame, states: StateLookup) -> DataFrame:
    """Count rows, parseable or not, per state code and name key as ``n_rows``. Each spelling is normalized only once."""
    spelling_counts = bronze.groupBy("estado", "municipio").agg(
        *aliased_exprs(n_rows="count(*)")
    )
    return (
        _with_name_key(spelling_counts, states)
        .groupBy(*NAME_KEY)
        .agg(*aliased_exprs(n_rows="sum(n_rows)"))
    )


def coalesce_column_aliases(bronze: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Fill nulls in stored bronze rows from columns that had a different name in the source file.

    ``aliases`` maps each alias to its canonical column; the first non-null alias in mapping order is used. Adds
    ``n_recovered``, the number of cells filled.
    """
    extra_cell_sql = "get(filter(_extra_cells, cell -> cell.name = {}), 0).value".format
    alias_values = {
        alias: alias if alias in bronze.columns else extra_cell_sql(quote(alias))
        for alias in aliases
    }
    fallbacks = {
        column: f"coalesce({', '.join(expr for alias, expr in alias_values.items() if aliases[alias] == column)})"
        for column in aliases.values()
    }
    recovered_flags = (
        f"int({column} IS NULL AND {fallback} IS NOT NULL)"
        for column, fallback in fallbacks.items()
    )
    filled_cols = {
        column: F.expr(f"coalesce({column}, {fallback})")
        for column, fallback in fallbacks.items()
    }
    return bronze.withColumns(
        filled_cols | {"n_recovered": F.expr(" + ".join(["0", *recovered_flags]))}
    )


def rejected_prices(bronze: DataFrame, localized: bool = False) -> DataFrame:
    """Return the raw rows that ``typed_prices`` drops, listing the invalid columns in ``bad_columns``.

    With ``localized``, return only those that ``recover_localized_prices`` cannot parse either.
    """
    bad_columns_sql = ", ".join(
        f"IF({cell.acceptable}, NULL, '{cell.source}')"
        for cell in _strict_cells(localized).values()
    )
    rejected = bronze.filter(f"NOT ({_is_parseable_sql(localized)})")
    return rejected.withColumn(
        "bad_columns", F.expr(f"array_compact(array({bad_columns_sql}))")
    )


def count_rejected_cells(bronze: DataFrame) -> DataFrame:
    """Count the cells that fail strict parsing, by file, column and raw value."""
    cell_structs = ", ".join(
        f"named_struct('column_name', '{cell.source}', 'raw_value', IF({cell.acceptable}, NULL, {cell.source}))"
        for cell in _strict_cells(localized=False).values()
    )
    return (
        bronze.filter(f"NOT ({_is_parseable_sql(localized=False)})")
        .selectExpr("_source_file", f"inline(array({cell_structs}))")
        .filter("raw_value IS NOT NULL")
        .groupBy("_source_file", "column_name", "raw_value")
        .agg(*aliased_exprs(n_cells="count(*)"))
    )


def profile_lenient_cells(bronze: DataFrame) -> DataFrame:
    """Return each distinct raw value of the margin and coefficient columns with its count and parsed ``value``.

    These columns never cause a rejection, so this is where values that silently became null show up.
    """
    cells = _lenient_cells(localized=False).values()
    counts = (
        bronze.groupingSets(
            [[cell.source] for cell in cells], *(cell.source for cell in cells)
        )
        .agg(*aliased_exprs(n_cells="count(*)"))
        .filter(" OR ".join(f"{cell.source} IS NOT NULL" for cell in cells))
    )
    when_clauses = " ".join(
        f"WHEN {cell.source} IS NOT NULL THEN '{cell.source}'" for cell in cells
    )
    return counts.selectExpr(
        f"CASE {when_clauses} END AS column_name",
        f"coalesce({', '.join(cell.source for cell in cells)}) AS raw_value",
        f"coalesce({', '.join(cell.value_or_null for cell in cells)}) AS value",
        "n_cells",
    )


def recover_localized_prices(rejected: DataFrame, states: StateLookup) -> DataFrame:
    """Reparse rejected rows, also accepting dd/MM/yyyy dates and decimal commas."""
    return _cast_survey_columns(
        rejected.filter(_is_parseable_sql(localized=True)), states, localized=True
    )


def deduplicate_prices(resolved: DataFrame) -> DataFrame:
    """Return the latest loaded price per municipality, product and week, breaking ties on the measures.

    Applying it to a union of its own results equals applying it to all the input, so it is also the merge rule.
    """
    measure_cols = (
        "numero_postos_pesquisados",
        "preco_medio_revenda",
        "preco_minimo_revenda",
        "preco_maximo_revenda",
    )
    order_cols = (
        "ingested_at",
        "preco_medio_revenda",
        "numero_postos_pesquisados",
        "preco_minimo_revenda",
        "preco_maximo_revenda",
        "uf_sigla",
    )
    valid_prices = resolved.filter(all_not_null(*PRICE_KEY, "preco_medio_revenda"))
    # A sort compares whole rows only when its first column ties, so put a high-cardinality numeric prefix first.
    sort_prefix = "shiftleft(bigint(codigo_ibge), 16) | (hash(produto, data_inicial) & 65535) AS _lead"
    prices = valid_prices.selectExpr(
        *PRICE_KEY, "uf_sigla", *measure_cols, "ingested_at", sort_prefix
    )
    return max_row_per_group(prices, ("_lead", *PRICE_KEY), order_cols).drop("_lead")


def parse_wholesale_rows(
    bronze: DataFrame, states: StateLookup, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse valid wholesale rows, passing through the ``carry`` columns. Week, state and product keys may repeat."""
    cast_exprs = {name: cell.value for name, cell in _WHOLESALE_CELLS.items()}
    return (
        states.attach(bronze.filter(_is_valid_wholesale_sql()))
        .filter("uf_sigla IS NOT NULL")
        .select(
            "uf_sigla",
            *carry,
            *aliased_exprs(produto=normalize_label("produto"), **cast_exprs),
        )
        .select(*WHOLESALE_KEY, "preco_medio_distribuicao", "ingested_at", *carry)
    )


def get_latest_wholesale_prices(bronze: DataFrame, states: StateLookup) -> DataFrame:
    """Return the latest loaded wholesale price per week, state and product, breaking ties by highest price."""
    return max_row_per_group(
        parse_wholesale_rows(bronze, states),
        WHOLESALE_KEY,
        ["ingested_at", "preco_medio_distribuicao"],
    )


def rejected_wholesale(bronze: DataFrame, states: StateLookup) -> DataFrame:
    """Return the invalid raw wholesale rows with a rejection ``reason``."""
    reason = f"CASE WHEN NOT {_is_valid_wholesale_sql()} THEN 'unreadable' WHEN uf_sigla IS NULL THEN 'no_state' END"
    return (
        states.attach(bronze)
        .select(*bronze.columns, *aliased_exprs(reason=reason))
        .filter("reason IS NOT NULL")
    )


def station_quotes(
    bronze: DataFrame, states: StateLookup, municipalities: MunicipalityResolver
) -> DataFrame:
    """Return one positive pump price per station, product and day, with its municipality and survey week."""
    cast_exprs = {name: cell.value for name, cell in _STATION_CELLS.items()}
    resolved = filter_resolved(
        municipalities.resolve(
            _with_name_key(bronze.filter(_is_valid_quote_sql()), states)
        )
    )
    quotes = resolved.select(
        "posto_id",
        "codigo_ibge",
        "uf_sigla",
        *aliased_exprs(
            produto=normalize_label("produto"),
            bandeira=normalize_label("bandeira"),
            **cast_exprs,
        ),
    )
    order_cols = ("ingested_at", "valor_venda", "codigo_ibge", "uf_sigla", "bandeira")
    return max_row_per_group(quotes, QUOTE_KEY, order_cols).selectExpr(
        *QUOTE_KEY,
        f"{week_start('data_coleta')} AS data_inicial",
        "codigo_ibge",
        "uf_sigla",
        "bandeira",
        "valor_venda",
        "ingested_at",
    )


def rejected_station_rows(
    bronze: DataFrame, states: StateLookup, municipalities: MunicipalityResolver
) -> DataFrame:
    """Return the invalid or unresolved raw station rows with a rejection ``reason``."""
    reason = f"""CASE WHEN NOT {_is_valid_quote_sql()} THEN IF(first_match, 'unreadable', NULL)
                      WHEN municipio_nao_resolvido THEN 'unresolved' END"""
    resolved = municipalities.resolve_marked(_with_name_key(bronze, states))
    return resolved.select(*bronze.columns, *aliased_exprs(reason=reason)).filter(
        "reason IS NOT NULL"
    )


def _lenient_cells(localized: bool) -> dict[str, Cell]:
    """Return the survey columns in which an unparseable value, usually the '-' placeholder, becomes null."""
    return {
        "margem_media_revenda": decimal_cell("margem_media_revenda", comma=localized),
        "coef_variacao_revenda": decimal_cell(
            "coef_de_variacao_revenda", scale=4, comma=localized
        ),
    }


def _strict_cells(localized: bool) -> dict[str, Cell]:
    """Return the survey columns that must be parseable, keyed by silver column name."""
    price_cols = (
        "preco_medio_revenda",
        "desvio_padrao_revenda",
        "preco_minimo_revenda",
        "preco_maximo_revenda",
    )
    return {
        "data_inicial": date_cell("data_inicial", day_first=localized),
        "data_final": date_cell("data_final", day_first=localized),
        "numero_postos_pesquisados": integer_cell(
            "numero_de_postos_pesquisados", comma=localized
        ),
        **{name: decimal_cell(name, comma=localized) for name in price_cols},
        "ingested_at": LOAD_TIME,
    }


def _is_parseable_sql(localized: bool) -> str:
    return all_cells_valid(_strict_cells(localized).values())


def _cast_survey_columns(
    valid_rows: DataFrame,
    states: StateLookup,
    localized: bool,
    carry: Sequence[str] = (),
) -> DataFrame:
    parsed = valid_rows.selectExpr(
        "regiao",
        "estado",
        "municipio",
        "produto",
        "unidade_de_medida",
        "_source_file",
        *carry,
        *(f"{cell.value} AS {name}" for name, cell in _strict_cells(localized).items()),
        *(
            f"{cell.value_or_null} AS {name}"
            for name, cell in _lenient_cells(localized).items()
        ),
    )
    # Casts and text normalization are compiled separately. Together they exceed the JVM's JIT method size limit.
    return _with_name_key(observe_row_count(parsed, "rows_typed"), states).selectExpr(
        "data_inicial",
        "data_final",
        f"{normalize_label('regiao')} AS regiao",
        f"{normalize_label('estado')} AS uf_nome_raw",
        "uf_sigla",
        f"{normalize_label('municipio')} AS nome_municipio_raw",
        "nome_municipio_normalizado",
        f"{normalize_label('produto')} AS produto",
        "numero_postos_pesquisados",
        f"{trim('unidade_de_medida')} AS unidade_medida",
        "preco_medio_revenda",
        "desvio_padrao_revenda",
        "preco_minimo_revenda",
        "preco_maximo_revenda",
        "margem_media_revenda",
        "coef_variacao_revenda",
        "_source_file",
        "ingested_at",
        *carry,
    )


def _is_valid_wholesale_sql() -> str:
    is_parseable = " AND ".join(cell.readable for cell in _WHOLESALE_CELLS.values())
    return f"coalesce(produto IS NOT NULL AND {is_parseable}, false)"


def _is_valid_quote_sql() -> str:
    is_parseable = " AND ".join(cell.readable for cell in _STATION_CELLS.values())
    is_positive = f"{_STATION_CELLS['valor_venda'].value} > 0"
    return f"coalesce({all_not_null('posto_id', 'produto')} AND {is_parseable} AND {is_positive}, false)"


def _with_name_key(bronze: DataFrame, states: StateLookup) -> DataFrame:
    # match_key breaks whole-stage codegen. Computing it before the join shares that cost with the state's join key.
    return states.attach(
        bronze.selectExpr(
            "*", f"{match_key('municipio')} AS nome_municipio_normalizado"
        )
    )
