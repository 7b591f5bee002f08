"""Parsing of municipality registry downloads: pages of nested JSON, or of flat CSV as a fallback."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pumpwatch.functions.sql import all_not_null, quote, quote_all
from pumpwatch.sources.delimited import (
    cells,
    split_records,
    parse_delimited_text,
    strip_bom,
)

REGISTRY_COLUMNS = ("codigo_ibge", "nome_municipio", "uf_sigla", "uf_nome", "regiao")

# The primary path's leaf fields use VARIANT, the only type that distinguishes a missing key from a null value.
ITEM_SCHEMA = """STRUCT<
    id: STRING,
    nome: STRING,
    microrregiao: STRUCT<mesorregiao: STRUCT<UF: STRUCT<sigla: VARIANT, nome: VARIANT, regiao: STRUCT<nome: VARIANT>>>>,
    `regiao-imediata`: STRUCT<`regiao-intermediaria`: STRUCT<UF: STRUCT<sigla: STRING>>>
>"""


def read_download(spark: SparkSession, path: str, fetched_at: datetime) -> DataFrame:
    """Read the .json or .csv files under ``path`` as the pages of one download. ``fetched_at`` is in UTC."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS payload_id",
        f"TIMESTAMP_NTZ '{fetched_at}' AS fetched_at",
        "lower(substring_index(_metadata.file_name, '.', -1)) AS formato",
        "value AS payload",
    )


def parse_pages(payloads_df: DataFrame) -> DataFrame:
    """Parse each page's JSON ``items`` or CSV ``header``, and add a ``readable`` flag."""
    # The JSON parser ignores trailing content after a complete value, so append a sentinel and check that it
    # parses as the next element. The sentinel is the page's own hash, which the page cannot contain.
    with_sentinel = _from_json(
        """concat('[', json, ', "', sha2(json, 256), '"]')""", "ARRAY<STRING>"
    )
    is_json_array = (
        rf"json RLIKE r'\A\s*\[' AND get({with_sentinel}, 1) = sha2(json, 256)"
    )
    has_only_objects = f"forall({_from_json('json', 'ARRAY<STRUCT<id: STRING>>')}, item -> item IS NOT NULL)"
    first_record = f"coalesce(get({split_records('text', "','")}, 0), '')"
    has_required_columns = (
        f"size(array_except(array({quote_all(REGISTRY_COLUMNS)}), header)) = 0"
    )
    return (
        payloads_df.selectExpr(
            "payload_id",
            "fetched_at",
            "IF(formato = 'json', payload, NULL) AS json",
            f"IF(formato = 'csv', {strip_bom('payload')}, NULL) AS text",
        )
        .selectExpr(
            "* EXCEPT (json)",
            f"IF({is_json_array} AND {has_only_objects}, {_from_json('json', 'ARRAY<STRING>')}, NULL) AS items",
            f"IF(text IS NOT NULL, {cells(first_record, "','")}, NULL) AS header",
        )
        .selectExpr(
            "*",
            f"items IS NOT NULL OR coalesce({has_required_columns}, false) AS readable",
        )
    )


def flatten_pages(pages_df: DataFrame) -> DataFrame:
    """Flatten readable ``parse_pages`` output to one row per municipality, with ``payload_id`` and ``fetched_at``."""
    readable_df = pages_df.filter("readable")
    integer_code = r"IF(codigo_ibge RLIKE r'\A\s*[+-]?\d+\s*\z', try_cast(codigo_ibge AS BIGINT), NULL)"
    items_df = (
        _extract_json_items(readable_df)
        .union(_extract_csv_items(readable_df))
        .toDF("payload_id", "fetched_at", *REGISTRY_COLUMNS)
    )
    return items_df.selectExpr(
        "payload_id",
        "fetched_at",
        f"{integer_code} AS codigo_ibge",
        *REGISTRY_COLUMNS[1:],
    )


def _from_json(json_expr: str, schema: str) -> str:
    """Build a SQL expression that parses strict JSON. For duplicate keys, the last value is used."""
    return f"from_json({json_expr}, {quote(schema)}, map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"


def _extract_json_items(pages_df: DataFrame) -> DataFrame:
    """Flatten JSON items. If the primary state path is incomplete, take only the state code from the fallback path."""
    state_code, state_name, region = (
        f"item.microrregiao.mesorregiao.UF.{field}"
        for field in ("sigla", "nome", "regiao.nome")
    )
    is_complete = all_not_null(state_code, state_name, region)
    return (
        pages_df.selectExpr("payload_id", "fetched_at", "explode(items) AS item")
        .selectExpr(
            "payload_id", "fetched_at", f"{_from_json('item', ITEM_SCHEMA)} AS item"
        )
        .selectExpr(
            "payload_id",
            "fetched_at",
            "item.id",
            "item.nome",
            f"IF({is_complete}, string({state_code}), item.`regiao-imediata`.`regiao-intermediaria`.UF.sigla) AS uf_sigla",
            f"IF({is_complete}, string({state_name}), NULL) AS uf_nome",
            f"IF({is_complete}, string({region}), NULL) AS regiao",
        )
    )


def _extract_csv_items(pages_df: DataFrame) -> DataFrame:
    grid_df = parse_delimited_text(
        pages_df.selectExpr(
            "payload_id", "fetched_at", "header", "text", "',' AS delimiter"
        )
    )
    column_exprs = (
        f"get(cells, int(array_position(header, '{name}')) - 1) AS {name}"
        for name in REGISTRY_COLUMNS
    )
    return grid_df.filter("row_no > 0").selectExpr(
        "payload_id", "fetched_at", *column_exprs
    )
