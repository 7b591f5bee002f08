"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert each SQL expression to a column aliased to its keyword name."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quote(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also escaping the parser's ``${variable}`` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quote_all(values: Iterable[str]) -> str:
    """Return a comma-separated list of string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quote, values))


def all_not_null(*columns: str) -> str:
    """True where none of the columns is null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def row_hash(columns: Iterable[str]) -> str:
    """Compute a 64-bit row hash. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    hash_inputs = ", ".join(f"`{column}`, `{column}` IS NULL" for column in columns)
    return f"xxhash64({hash_inputs})"
