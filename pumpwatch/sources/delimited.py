"""Parse delimited text into a grid of cells when the delimiter and header are not known in advance.

Spark's CSV source uses one delimiter for all files and provides no row numbers, so records and cells are
parsed with built-in string functions instead.
"""

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import quote

# Candidate delimiters, in tie-breaking order.
DELIMITERS = (",", ";", "\t", "|")
DELIMITER_SAMPLE_LINES = 50

IS_UTF8 = "is_valid_utf8(string(file_bytes))"

# Matches one cell: quoted segments, which may contain anything, then unquoted text. {d} is the delimiter placeholder.
_CELL_PATTERN = r'(?:"[^"]*+")*+(?:[^{d}\r\n]++|\r(?!\n))*+'


def read_delimited_grid(
    files: DataFrame, fallback_encoding: str | None = None, max_rows: int | None = None
) -> DataFrame:
    """Parse files (``file_path``, ``file_bytes``) into ``row_no`` and ``cells``, up to ``max_rows`` per file if set.

    Files that are not valid UTF-8 are decoded with ``fallback_encoding``, or produce no rows if it is not set.
    """
    fallback_expr = (
        f"decode(file_bytes, {quote(fallback_encoding)})"
        if fallback_encoding
        else "NULL"
    )
    text_expr = (
        f"IF({IS_UTF8}, {strip_bom('string(file_bytes)')}, {fallback_expr}) AS text"
    )
    decoded = files.selectExpr("file_path", text_expr).selectExpr(
        "*", f"substring_index(text, '\\n', {DELIMITER_SAMPLE_LINES}) AS head"
    )
    return parse_delimited_text(
        decoded.selectExpr(
            "file_path", "text", f"{_detect_delimiter('head')} AS delimiter"
        ),
        max_rows,
    )


def parse_delimited_text(texts: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Explode each text into one row per record, replacing ``text`` and ``delimiter`` with ``row_no`` and ``cells``."""
    passthrough_columns = [
        column for column in texts.columns if column not in ("text", "delimiter")
    ]
    records_expr = split_records("text", "delimiter")
    limited_records_expr = (
        records_expr if max_rows is None else f"slice({records_expr}, 1, {max_rows})"
    )
    records = texts.selectExpr(
        *passthrough_columns,
        "delimiter",
        f"posexplode({limited_records_expr}) AS (row_no, record)",
    )
    return records.selectExpr(
        *passthrough_columns,
        "bigint(row_no) AS row_no",
        f"{cells('record', 'delimiter')} AS cells",
    )


def strip_bom(text: str) -> str:
    """Return SQL that strips a leading byte-order mark from the text."""
    return rf"IF(startswith({text}, '\ufeff'), substr({text}, 2), {text})"


def split_records(text: str, delimiter: str) -> str:
    """Return SQL that splits text into an array of records, skipping empty lines outside quotes."""
    nonempty_line_start = r"(?<![^\n])(?!\r?\n|\z)"
    record_pattern = f"{nonempty_line_start}{_CELL_PATTERN}(?:[{{d}}]{_CELL_PATTERN})*+"
    return f"regexp_extract_all({text}, {_delimiter_pattern_sql(record_pattern, delimiter)}, 0)"


def cells(record: str, delimiter: str) -> str:
    """Return SQL that splits a record into unquoted, untrimmed cells.

    Empty cells become null and trailing nulls are dropped. Most records have neither quotes nor empty cells,
    so they use a plain ``split`` as a fast path.
    """
    has_empty_cell = (
        f"contains(concat({delimiter}, {record}, {delimiter}), repeat({delimiter}, 2))"
    )
    has_quote = f"contains({record}, '\"')"
    fast_path_expr = rf"split({record}, concat('\\', {delimiter}))"
    return f"IF({has_quote} OR {has_empty_cell}, {_split_cells(record, delimiter)}, {fast_path_expr})"


def _split_cells(record: str, delimiter: str) -> str:
    raw_cells = f"regexp_extract_all(concat({delimiter}, {record}), {_delimiter_pattern_sql(f'[{{d}}]({_CELL_PATTERN})', delimiter)}, 1)"
    is_quoted = """startswith(cell, '"') AND endswith(cell, '"') AND cell <> '"'"""
    unquoted = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    values = f"""transform({raw_cells}, cell -> CASE WHEN cell IN ('', '""') THEN NULL
                                                   WHEN {is_quoted} THEN {unquoted} ELSE cell END)"""
    last_non_null_position = (
        "array_max(transform(row, (cell, i) -> IF(cell IS NULL, 0, i + 1)))"
    )
    return (
        f"transform(array({values}), row -> slice(row, 1, {last_non_null_position}))[0]"
    )


def _delimiter_pattern_sql(template: str, delimiter: str) -> str:
    return f"replace({quote(template)}, '{{d}}', {delimiter})"


def _detect_delimiter(text: str) -> str:
    """Return SQL that picks the most frequent candidate delimiter: the one whose removal leaves the shortest text."""
    candidates = ", ".join(
        f"struct(octet_length(replace({text}, {quote(delimiter)}, '')), {rank}, {quote(delimiter)} AS mark)"
        for rank, delimiter in enumerate(DELIMITERS)
    )
    return f"least({candidates}).mark"
