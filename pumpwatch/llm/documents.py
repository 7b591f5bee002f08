"""Shared helpers for the text operators: document keys, ordering, sampling and joining results to documents.

A documents table has ``doc_id`` and ``text`` columns; both are nullable and ids need not be unique. A *document* is
a distinct (``doc_id``, ``text``) pair, so rows that match on both are duplicates of one document. Documents are
ordered by id, nulls last, with a hash of the text as the tiebreaker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.operators.joins import Lookup

DOCUMENT_KEY = ["doc", "variant"]

_MAX_DOC_ID = 2**63 - 1
_SAMPLE_RANGE = 2**40


def key_columns() -> list[Column]:
    """Return ``doc`` and ``variant``, the non-null numeric key columns that identify and order documents."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(doc_id.isNull(), "text").alias("variant"),
    ]


def doc_id_from_key(key_column: str) -> Column:
    """Recover ``doc_id`` from ``key_column``, mapping the sentinel value back to null."""
    return F.nullif(F.col(key_column), F.lit(_MAX_DOC_ID))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def attach(documents: DataFrame, results: DataFrame | Lookup) -> tuple[DataFrame, str]:
    """Left-join ``results`` as a struct column, null if unmatched. Return the joined DataFrame and the column name.

    The results are broadcast only if passed as a ``Lookup`` measured to be small enough.
    """
    results = (
        results
        if isinstance(results, Lookup)
        else Lookup(results, fits_broadcast=False)
    )
    struct_name = unique_column_name(documents, "result")
    doc, variant = key_columns()
    join_condition = (doc == F.col(f"{struct_name}.doc")) & (
        variant == F.col(f"{struct_name}.variant")
    )
    nested = results.rows.select(F.struct("*").alias(struct_name)).hint(
        "broadcast" if results.fits_broadcast else "merge"
    )
    return documents.join(nested, join_condition, "left"), struct_name


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest hashes of ``keys``, so the result is independent of partitioning.

    A hash threshold first filters to about twice that many rows; otherwise every partition would send
    ``max_rows`` rows to the single task that computes the global top-N.
    """
    sample_hash = F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(_SAMPLE_RANGE))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(sample_hash < int(fraction * _SAMPLE_RANGE))
        .orderBy(sample_hash, *keys)
        .limit(max_rows)
    )
