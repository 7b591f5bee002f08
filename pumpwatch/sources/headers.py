"""Header row detection and column name normalization for files that may start with a preamble."""

import re
import unicodedata
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs, quote_all
from pumpwatch.operators.joins import Lookup, lookup_join

# Column titles that identify a header row.
HEADER_KEYWORDS = ("DATA INICIAL", "MUNICÍPIO", "MUNICIPIO", "PRODUTO", "ESTADO")
MIN_HEADER_KEYWORDS = 3
HEADER_SEARCH_ROWS = 50


def detect_headers(grid_df: DataFrame, max_rows: int = HEADER_SEARCH_ROWS) -> DataFrame:
    """Return ``header_row`` and ``column_names`` for each file that has a header.

    The header is the earliest row within the first ``max_rows`` where enough distinct keywords match whole cells.
    """
    whitespace = r"[\p{IsWhite_Space}\x1c-\x1f]"
    titles_expr = rf"transform(cells, cell -> upper(regexp_replace(cell, r'\A{whitespace}++|{whitespace}++\z', '')))"
    keyword_count = (
        f"size(array_intersect({titles_expr}, array({quote_all(HEADER_KEYWORDS)})))"
    )
    return (
        grid_df.filter(
            f"row_no < {max_rows} AND {keyword_count} >= {MIN_HEADER_KEYWORDS}"
        )
        .groupBy("file_path")
        .agg(
            *aliased_exprs(
                header_row="int(min(row_no))", titles="min_by(cells, row_no)"
            )
        )
        .select(
            "file_path",
            "header_row",
            F.arrow_udf(_normalize_headers, "ARRAY<STRING>")("titles").alias(
                "column_names"
            ),
        )
    )


def with_row_counts(headers: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Add ``n_rows``, the number of grid rows below each file's header."""
    last_rows_df = grid_df.groupBy("file_path").agg(
        *aliased_exprs(last_row="max(row_no)")
    )
    return headers.join(last_rows_df, "file_path").selectExpr(
        "* EXCEPT (last_row)", "last_row - header_row AS n_rows"
    )


def extract_data_rows(grid_df: DataFrame, headers: DataFrame | Lookup) -> DataFrame:
    """Return the grid rows below each file's header, joined with the columns of ``headers``."""
    return lookup_join(grid_df, headers, ["file_path"]).filter("row_no > header_row")


def unpivot_cells(grid_df: DataFrame, headers: DataFrame) -> DataFrame:
    """Unpivot to one row per data row and header column, so that files of any layout can be queried together."""
    return (
        extract_data_rows(grid_df, headers)
        .selectExpr(
            "file_path",
            "row_no",
            "cells",
            "posexplode(column_names) AS (column_no, column_name)",
        )
        .selectExpr(
            "file_path",
            "row_no",
            "column_no",
            "column_name",
            "get(cells, column_no) AS cell_value",
        )
    )


def column_names(titles: list[str | None]) -> list[str]:
    """Normalize header titles to ASCII slugs, naming blanks by position and numbering duplicates."""
    name_counts, names = Counter(), []
    for position, title in enumerate(titles):
        ascii_title = "".join(
            char
            for char in unicodedata.normalize("NFKD", title or "")
            if char.isascii()
        )
        name = (
            "_".join(re.findall("[a-z0-9]+", ascii_title.lower())) or f"col_{position}"
        )
        name_counts[name] += 1
        names.append(name if name_counts[name] == 1 else f"{name}_{name_counts[name]}")
    return names


def _normalize_headers(headers: pa.Array) -> pa.Array:
    return pa.array(
        [column_names(titles or []) for titles in headers.to_pylist()],
        pa.list_(pa.string()),
    )
