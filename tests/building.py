"""Test data builders for small raw tables and files. All places, prices and files are synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pumpwatch.sources.tables import SCHEMAS, table_path

FIRST_WEEK = date(2025, 1, 5)
STATES = [
    {"uf_nome": "Sertão Alto", "uf_sigla": "SP"},
    {"uf_nome": "Ribeira", "uf_sigla": "RJ"},
]

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "BINARY": pa.binary(),
    "ARRAY<STRING>": pa.list_(pa.string()),
}
_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def week_start(week_no: int) -> date:
    return FIRST_WEEK + timedelta(weeks=week_no)


def make_survey_row(
    municipio: str | None = "VILA UM",
    price: object = "6.000",
    week_no: int = 0,
    **cells,
) -> dict:
    """Build a valid bronze row for the weekly survey, with ``cells`` overriding the default values."""
    price = None if price is None else str(price)
    return {
        "data_inicial": str(week_start(week_no)),
        "data_final": str(week_start(week_no) + timedelta(days=6)),
        "regiao": "PLANALTO",
        "estado": "SERTAO ALTO",
        "municipio": municipio,
        "produto": "GASOLINA COMUM",
        "numero_de_postos_pesquisados": "4",
        "unidade_de_medida": "R$/l",
        "preco_medio_revenda": price,
        "desvio_padrao_revenda": "0.150",
        "preco_minimo_revenda": price,
        "preco_maximo_revenda": price,
        "margem_media_revenda": "-",
        "coef_de_variacao_revenda": "0.025",
        "_ingested_at": "2025-06-01T09:00:00+00:00",
        "_source_file": "week.csv",
        "fonte": "semanal_revenda",
        "ano_mes": "2025-01",
        **cells,
    }


def make_municipality_row(
    code: int | None,
    name: str | None,
    state: str | None = "SP",
    day: date = date(2025, 1, 1),
) -> dict:
    return {
        "codigo_ibge": code,
        "nome_municipio": name,
        "uf_sigla": state,
        "uf_nome": "Sertão Alto",
        "regiao": "Planalto",
        "_ingested_at": f"{day}T00:00:00+00:00",
        "snapshot_date": day,
    }


def exception(name: str | None, code: int | None, state: str | None = "SP") -> dict:
    return {
        "nome_anp_normalizado": name,
        "uf_sigla": state,
        "codigo_ibge": code,
        "nome_ibge_correto": "Curated",
    }


def make_landed_file_row(
    path: str,
    content: bytes | str,
    feed: str = "semanal_revenda",
    period: str = "2026-01",
    day: int = 1,
) -> dict:
    return {
        "file_path": path,
        "fonte": feed,
        "ano_mes": period,
        "received_at": datetime(2025, 12, 31) + timedelta(days=day),
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }


def make_raw_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]),
    )


def make_raw_df(spark: SparkSession, name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_raw_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables to ``folder``. By default, the state map has two states and the other tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_raw_table(name, {"state_map": STATES, **tables}.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(table_path(folder, name)).to_pylist()


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def make_current_prices_df(
    spark: SparkSession, prices: Sequence[tuple[int, int, object]], product: str = "GLP"
) -> DataFrame:
    """Build current prices for one state and product from (municipality code, week number, price) tuples."""
    schema = "codigo_ibge BIGINT, produto STRING, data_inicial DATE, uf_sigla STRING, preco_medio_revenda DECIMAL(10,3)"
    return make_df(
        spark,
        schema,
        [
            (code, product, week_start(n), "SP", to_price_decimal(price))
            for code, n, price in prices
        ],
    )


def to_price_decimal(value: object) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.001"))


def make_workbook(
    rows_xml: str,
    shared_strings_xml: str = "",
    formats: Sequence[int | str] = (0,),
    options: str = "",
) -> bytes:
    """Build an .xlsx file whose first sheet, stored as sheet2.xml, contains the given row elements.

    Cell style i uses ``formats[i]``, either a built-in number format ID or a custom format code.
    """
    format_codes = {
        164 + i: escape(code, {'"': "&quot;"})
        for i, code in enumerate(formats)
        if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{code}"/>'
        for format_id, code in format_codes.items()
    )
    styles_xml = "".join(
        f'<xf numFmtId="{164 + i if 164 + i in format_codes else code}"/>'
        for i, code in enumerate(formats)
    )
    relationships_xml = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet{n}.xml"/>'
        for n in (1, 2)
    )
    format_sheet = (
        f"<worksheet {_SHEET_NAMESPACE}><sheetData>{{}}</sheetData></worksheet>".format
    )
    parts = {
        "xl/workbook.xml": f'<workbook {_SHEET_NAMESPACE} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{options}<sheets>'
        '<sheet name="a" sheetId="2" r:id="r2"/><sheet name="b" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/styles.xml": f"<styleSheet {_SHEET_NAMESPACE}><numFmts>{formats_xml}</numFmts>"
        f"<cellXfs>{styles_xml}</cellXfs></styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_SHEET_NAMESPACE}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": format_sheet(make_inline_rows_xml([["notes"]])),
        "xl/worksheets/sheet2.xml": format_sheet(rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_inline_rows_xml(rows: Sequence[Sequence[str | None]]) -> str:
    """Build worksheet row elements with cell values stored as inline strings."""
    format_cell = '<c r="{}{}" t="inlineStr"><is><t>{}</t></is></c>'.format
    return "".join(
        f'<row r="{n}">{"".join(format_cell(chr(65 + i), n, escape(text)) for i, text in enumerate(row) if text)}</row>'
        for n, row in enumerate(rows, 1)
    )
