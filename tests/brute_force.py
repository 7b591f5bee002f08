"""Slow, pure-Python reference implementations of computations that cannot be expressed in SQL."""

import csv
import hashlib
import io
import json
import re
import unicodedata
import zipfile
from datetime import date, timedelta
from xml.dom import minidom

from pumpwatch.domain import FEEDS
from pumpwatch.sources.headers import HEADER_KEYWORDS
from pumpwatch.sources.registry import REGISTRY_COLUMNS

Grid = list[list[str | None]]


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(min(previous[j] + (x != y), previous[j + 1] + 1, costs[j] + 1))
    return costs[-1]


def match_key(text: str) -> str:
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    )
    normalized = re.sub(
        "[ \t\n\f\r]+", " ", unicodedata.normalize("NFC", unaccented).lower()
    )
    return normalized.strip(
        "".join(char for char in normalized if unicodedata.category(char) == "Zs")
    )


def grid(file: dict) -> Grid:
    extension = file["file_path"].lower().rpartition(".")[2]
    try:
        if extension == "csv":
            text = file["file_bytes"].decode("utf-8-sig")
            return _parse_csv_grid(
                text, max(",;\t|", key="".join(text.split("\n")[:50]).count)
            )
        return (
            _parse_sheet_grid(zipfile.ZipFile(io.BytesIO(file["file_bytes"])))
            if extension == "xlsx"
            else []
        )
    except (UnicodeDecodeError, zipfile.BadZipFile):
        return []


def lenient_grid(file: dict) -> Grid:
    """Parse a file like ``grid``, but treat .txt as .csv and fall back to Latin-1 for invalid UTF-8."""
    if not file["file_path"].lower().endswith((".csv", ".txt")):
        return grid(file)
    try:
        text = file["file_bytes"].decode()
    except UnicodeDecodeError:
        text = file["file_bytes"].decode("latin-1")
    return grid({"file_path": "file.csv", "file_bytes": text.encode()})


def find_header(
    rows: Grid, max_scan_rows: int = 50
) -> tuple[int, list[str]] | tuple[None, None]:
    for row_index, row in enumerate(rows[:max_scan_rows]):
        if (
            sum(
                any(cell and cell.strip().upper() == keyword for cell in row)
                for keyword in HEADER_KEYWORDS
            )
            > 2
        ):
            ascii_cells = (
                re.sub(r"[^\x00-\x7f]", "", unicodedata.normalize("NFKD", cell or ""))
                for cell in row
            )
            words = (
                "".join(
                    char if char.isalnum() else " " for char in text.lower()
                ).split()
                for text in ascii_cells
            )
            slugs = ["_".join(parts) or f"col_{i}" for i, parts in enumerate(words)]
            return row_index, [
                f"{s}_{slugs[:i].count(s) + 1}" if s in slugs[:i] else s
                for i, s in enumerate(slugs)
            ]
    return None, None


def load(
    files: list[dict],
    ingestion_log: list[dict],
    read_grid=grid,
    max_scan_rows: int = 50,
) -> list[dict]:
    """Process files sequentially in arrival order, returning each file's status and its ``rows`` as dicts."""
    logged_keys = {(record["fonte"], record["file_hash"]) for record in ingestion_log}
    seen_keys = set()
    results = []
    for file in sorted(
        files, key=lambda file: (file["received_at"], file["file_path"])
    ):
        dedup_key, cells = (
            file["fonte"],
            hashlib.sha256(file["file_bytes"]).hexdigest(),
        ), read_grid(file)
        header_index, columns = find_header(cells, max_scan_rows)
        skip_conditions = {
            "bad_feed": file["fonte"] not in FEEDS,
            "skipped": dedup_key in logged_keys,
            "rejected": header_index is None,
            "duplicate": dedup_key in seen_keys,
        }
        status = next(
            (name for name, applies in skip_conditions.items() if applies), "loaded"
        )
        result = {**file, "file_hash": dedup_key[1], "status": status, "rows": []}
        if status == "loaded":
            seen_keys.add(dedup_key)
            lineage = {"_source_file": file["file_path"].split("/")[-1], **file}
            rows = [
                {**lineage, **dict(zip(columns, row))}
                for row in cells[header_index + 1 :]
            ]
            result |= {
                "header_row": header_index,
                "n_rows": len(rows),
                "n_cols": len(columns) + 2,
            }
            result |= {"rows": rows, "names": columns}
        results.append(result)
    return results


def parse_registry_page(page: dict) -> list[tuple] | None:
    """Return the flattened rows of a registry page, or None if it cannot be parsed."""
    if page["formato"] == "csv":
        columns, *rows = _parse_csv_grid(page["payload"], ",") or [[]]
        if not set(REGISTRY_COLUMNS) <= set(columns):
            return None
        items = [
            tuple(map(dict(zip(columns, row)).get, REGISTRY_COLUMNS)) for row in rows
        ]
    else:
        try:
            objects = json.loads(page["payload"])
        except ValueError:
            return None
        if (
            page["formato"] != "json"
            or not isinstance(objects, list)
            or not all(isinstance(o, dict) for o in objects)
        ):
            return None
        items = [
            (item.get("id"), item.get("nome"), *_extract_state(item))
            for item in objects
        ]
    return [
        (int(code) if str(code).isdigit() else None, *rest) for code, *rest in items
    ]


def registry_snapshots(pages: list[dict]) -> list[tuple]:
    """Return (day, five registry columns, fetch time) rows from the latest valid fetch of each day."""
    rows_by_day = {}
    for fetched_at in sorted({page["fetched_at"] for page in pages}):
        parsed_pages = [
            parse_registry_page(page)
            for page in pages
            if page["fetched_at"] == fetched_at
        ]
        if None not in parsed_pages:
            rows_by_day[fetched_at.date()] = [
                (fetched_at.date(), *item, fetched_at)
                for items in parsed_pages
                for item in items
            ]
    return [row for rows in rows_by_day.values() for row in rows]


def _extract_state(item: dict) -> tuple:
    match item:
        case {
            "microrregiao": {
                "mesorregiao": {
                    "UF": {"sigla": code, "nome": name, "regiao": {"nome": region}}
                }
            }
        }:
            return code, name, region
        case {"regiao-imediata": {"regiao-intermediaria": {"UF": {"sigla": code}}}}:
            return code, None, None
    return None, None, None


def _parse_csv_grid(text: str, delimiter: str) -> Grid:
    rows = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
    return [_trim_trailing_empty([cell or None for cell in row]) for row in rows if row]


def _parse_sheet_grid(archive: zipfile.ZipFile) -> Grid:
    def find_elements(part: str, tag: str) -> list:
        part_exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    first_sheet_rel_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    sheet_path = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == first_sheet_rel_id
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    custom_formats = find_elements("styles.xml", "numFmt")
    date_format_ids = {
        "14",
        *(
            fmt.getAttribute("numFmtId")
            for fmt in custom_formats
            if "yy" in fmt.getAttribute("formatCode")
        ),
    }
    is_date = [
        style.getAttribute("numFmtId") in date_format_ids
        for style in find_elements("styles.xml", "xf")
    ]

    rows = []
    for cell in find_elements(sheet_path, "c"):
        address, value = cell.getAttribute("r"), get_text(cell, "v") or get_text(
            cell, "t"
        )
        if cell.getAttribute("t") == "s":
            value = shared_strings[int(value)]
        elif (
            value
            and not cell.getAttribute("t")
            and is_date[int(cell.getAttribute("s") or 0)]
        ):
            value = str(date(2026, 1, 4) + timedelta(days=int(value) - 46026))
        rows += [[None] * 26 for _ in range(int(address[1:]) - len(rows))]
        rows[int(address[1:]) - 1][ord(address[0]) - 65] = value or None
    return _trim_trailing_empty([_trim_trailing_empty(row) for row in rows])


def _trim_trailing_empty(values: list) -> list:
    while values and not values[-1]:
        values.pop()
    return values
