"""Parsing of the first sheet of .xlsx workbooks into a grid of cells.

Spark has no data source for zipped XML, so each task unzips its own files. A sheet has at most 1,048,576 rows,
which bounds the work per file.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame

GRID_SCHEMA = "file_path STRING, row_no BIGINT, cells ARRAY<STRING>"

_MAX_ROWS = 1_048_576
_ROWS_PER_BATCH = 10_000

# Exceptions raised by a corrupt archive or malformed XML within it. The bytes are already in memory, so none
# of these can be a transient storage error.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    RuntimeError,
)
_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError)

# IDs of the built-in XLSX number formats that display a calendar date.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def read_workbook_grid(files_df: DataFrame) -> DataFrame:
    """Read workbooks (``file_path``, ``file_bytes``) into ``row_no`` and ``cells``, skipping corrupt files."""
    return read_workbook_rows(files_df).filter("row_no IS NOT NULL")


def read_workbook_rows(files_df: DataFrame) -> DataFrame:
    """Like ``read_workbook_grid``, but each corrupt workbook yields one row with a null ``row_no``."""
    return files_df.select("file_path", "file_bytes").mapInArrow(
        _read_batches, GRID_SCHEMA
    )


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["file_path"], batch["file_bytes"]):
            try:
                rows = _read_first_sheet(zipfile.ZipFile(io.BytesIO(content.as_py())))
                row_numbers = range(max(rows, default=-1) + 1)
            except (*_ARCHIVE_ERRORS, *_CONTENT_ERRORS):
                rows, row_numbers = {}, [None]
            grid = {
                "file_path": pa.repeat(path, len(row_numbers)),
                "row_no": pa.array(row_numbers, pa.int64()),
                "cells": pa.array(
                    [rows.get(row_number, []) for row_number in row_numbers],
                    pa.list_(pa.string()),
                ),
            }
            yield from pa.table(grid).to_batches(_ROWS_PER_BATCH)


def _read_first_sheet(archive: zipfile.ZipFile) -> dict[int, list[str | None]]:
    """Return the first sheet's non-empty rows, keyed by zero-based row number."""

    def parse_part(name: str) -> Element:
        return ElementTree.fromstring(archive.read(name))

    workbook = parse_part("xl/workbook.xml")
    paths = {"sharedStrings": "xl/sharedStrings.xml", "styles": "xl/styles.xml"}
    for relationship in parse_part("xl/_rels/workbook.xml.rels"):
        target = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        paths[relationship.attrib["Id"]] = paths[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    strings, styles = (
        (
            parse_part(paths[part_type])
            if paths[part_type] in archive.namelist()
            else Element("absent")
        )
        for part_type in ("sharedStrings", "styles")
    )
    sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    sheet_rel_id = [value for name, value in sheet.items() if name.endswith("}id")][0]
    is_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.findall("{*}workbookPr")
    )
    reader = _CellReader(
        [_extract_text(item) for item in strings.findall("{*}si")],
        _date_styles(styles),
        is_1904_epoch,
    )

    rows, row_number = {}, 0
    for _, element in ElementTree.iterparse(archive.open(paths[sheet_rel_id])):
        if _name(element) == "row":
            row_number = int(element.get("r", row_number + 1))
            if not 1 <= row_number <= _MAX_ROWS:
                raise ValueError(f"Row {row_number} lies outside a sheet.")
            if values := reader.row(element):
                rows[row_number - 1] = values
            element.clear()
    return rows


class _CellReader:
    """Converts cell elements to text using the workbook's shared strings, date styles and date system."""

    def __init__(
        self, shared_strings: list[str], date_styles: set[str], is_1904_epoch: bool
    ):
        self._strings = shared_strings
        self._date_styles = date_styles
        self._from_1904 = is_1904_epoch

    def row(self, element: Element) -> list[str | None]:
        values, position = {}, -1
        for cell in element:
            position = _column_index(cell.get("r")) if cell.get("r") else position + 1
            if value := self._value(cell):
                values[position] = value
        return [values.get(position) for position in range(max(values, default=-1) + 1)]

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        children = {_name(child): child for child in cell}
        if "is" in children:
            return _extract_text(children["is"])
        raw_value = children["v"].text if "v" in children else None
        if raw_value and cell_type == "s":
            return self._strings[int(raw_value)]
        if raw_value and cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return self._date(raw_value)
        return raw_value

    def _date(self, serial: str) -> str:
        epoch = date(1904, 1, 1) if self._from_1904 else date(1899, 12, 30)
        try:
            return (epoch + timedelta(days=float(serial))).isoformat()
        except (ValueError, OverflowError):
            return serial


def _name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _extract_text(item: Element) -> str:
    """Return the full text of a plain or rich-text string, excluding phonetic hints."""
    return "".join(
        run.text or "" for run in (*item.findall("{*}t"), *item.findall("{*}r/{*}t"))
    )


def _column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference such as 'AB12'."""
    letters = cell_ref.rstrip("0123456789").upper()
    if not 1 <= len(letters) <= 3:
        raise ValueError(f"Cell {cell_ref} lies outside a sheet.")
    return (
        sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        - 1
    )


def _date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles that use a date format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERALS.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dy]|mmm", format_code)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }
