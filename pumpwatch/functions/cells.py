"""Strict parsers for raw string cells.

Spark's casts accept formats that are invalid in a survey, such as '2026' for a date or '1e3' for a price,
so each parser pairs the cast with a format check. They are separate expressions so that a query can filter
on the checks and cast only the columns it selects. The parsers never raise errors and do not depend on
the session time zone or ANSI mode.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pumpwatch.functions.text import trim

_ANY_YEAR = r"(?!0000)\d\d\d\d"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"

# (year, month, day) regexes that together match every valid calendar date.
_CALENDAR = (
    (_ANY_YEAR, "(?:0[1-9]|1[0-2])", r"(?:0[1-9]|1\d|2[0-8])"),
    (_ANY_YEAR, "(?:0[13-9]|1[0-2])", "(?:29|30)"),
    (_ANY_YEAR, "(?:0[13578]|1[02])", "31"),
    (_LEAP_YEAR, "02", "29"),
)
_ISO_DATE = "|".join(f"{year}-{month}-{day}" for year, month, day in _CALENDAR)
_DAY_FIRST_DATE = "|".join(f"{day}/{month}/{year}" for year, month, day in _CALENDAR)
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
_UTC_OFFSET = r"[+-](?:0\d|1[0-4]):[0-5]\d"


@dataclass(frozen=True)
class Cell:
    """SQL expressions for a raw column: the ``readable`` validity check (null for null input) and the parsed ``value``.

    ``usual`` is a fast-path regex for the most common valid formats. It never matches an invalid value or a semicolon.
    """

    source: str
    readable: str
    value: str
    usual: str

    @property
    def value_or_null(self) -> str:
        """The parsed value, or null if the cell is invalid."""
        return f"IF({self.readable}, {self.value}, NULL)"

    @property
    def acceptable(self) -> str:
        """True if the cell is null or parseable, false otherwise."""
        return f"({self.source} IS NULL OR {self.readable})"


def all_cells_valid(cells: Collection[Cell]) -> str:
    """True if every cell is null or parseable. Tries one fast-path regex per row, then falls back to per-cell checks."""
    row = " || ';' || ".join(cell.source for cell in cells)
    row_pattern = ";".join(cell.usual for cell in cells)
    return rf"IF(({row}) RLIKE r'\A{row_pattern}\z', true, {' AND '.join(cell.acceptable for cell in cells)})"


def date_cell(source: str, day_first: bool = False) -> Cell:
    """Parse a valid yyyy-MM-dd date. With ``day_first``, also accept dd/MM/yyyy."""
    text, pattern = trim(source), _ISO_DATE
    if day_first:
        text = f"array_join(reverse(split({text}, '/')), '-')"
        pattern = f"{_DAY_FIRST_DATE}|{_ISO_DATE}"
    return Cell(
        source,
        _matches_pattern(source, pattern),
        f"try_cast({text} AS DATE)",
        f"(?:{_ISO_DATE})",
    )


def decimal_cell(source: str, scale: int = 3, comma: bool = False) -> Cell:
    """Parse a plain number that fits DECIMAL(10, scale) after rounding half away from zero.

    With ``comma``, the decimal separator may be either a comma or a point.
    """
    text, separator = _normalize_decimal_separator(source, comma)
    integer_digits = 10 - scale
    overflow_pattern = f"9{{{integer_digits}}}{separator}9{{{scale}}}[5-9]"
    pattern = (
        rf"[+-]?0*(?!{overflow_pattern})\d{{1,{integer_digits}}}+(?:{separator}\d+)?"
    )
    fast_path_pattern = rf"\d{{1,{integer_digits - 1}}}+(?:\.\d++)?+"
    return Cell(
        source,
        _matches_pattern(source, pattern),
        f"try_cast({text} AS DECIMAL(10, {scale}))",
        fast_path_pattern,
    )


def integer_cell(source: str, comma: bool = False) -> Cell:
    """Parse a plain number that fits an INT after rounding half away from zero, so '12.0' becomes 12."""
    text, separator = _normalize_decimal_separator(source, comma)
    value = f"try_cast(try_cast({text} AS DECIMAL(10, 0)) AS INT)"
    matches_format = _matches_pattern(source, rf"[+-]?\d+(?:{separator}\d+)?")
    is_valid = (
        f"({matches_format} AND (octet_length({source}) < 10 OR {value} IS NOT NULL))"
    )
    return Cell(source, is_valid, value, r"\d{1,7}+(?:\.\d)?+")


def timestamp_cell(source: str) -> Cell:
    """Parse an ISO timestamp as a TIMESTAMP_NTZ in UTC. Timestamps without an offset are assumed to be UTC."""
    pattern = f"(?:{_ISO_DATE})(?:[T ]{_TIME_OF_DAY}(?:{_UTC_OFFSET}|Z)?)?"
    without_offset = f"try_cast(substring_index({source}, '+', 1) AS TIMESTAMP_NTZ)"
    local_time = rf"try_cast(regexp_extract({source}, r'\d.*\d', 0) AS TIMESTAMP_NTZ)"
    utc_time = f"convert_timezone(concat('UTC', regexp_extract({source}, r'{_UTC_OFFSET}', 0)), 'UTC', {local_time})"
    value = f"coalesce(IF(endswith({source}, '+00:00'), {without_offset}, NULL), {utc_time})"
    return Cell(source, _matches_pattern(source, pattern), value, pattern)


def _normalize_decimal_separator(source: str, comma: bool) -> tuple[str, str]:
    """Return SQL that normalizes the decimal separator to a point, and a regex for the allowed separators."""
    return (
        (f"replace({trim(source)}, ',', '.')", "[.,]")
        if comma
        else (trim(source), r"\.")
    )


def _matches_pattern(source: str, pattern: str) -> str:
    return rf"{source} RLIKE r'\A\p{{Zs}}*(?:{pattern})\p{{Zs}}*\z'"
