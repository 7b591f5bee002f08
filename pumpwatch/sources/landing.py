"""Landed survey files: listing, fingerprinting and decoding.

Landed files are represented as a DataFrame with one row per file: ``file_path`` (unique), ``fonte`` (feed),
``ano_mes`` (period label), ``received_at`` and ``file_bytes`` (null if the file is too large to read).
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.domain import FEEDS
from pumpwatch.functions.sql import quote, quote_all
from pumpwatch.operators.joins import lookup_join
from pumpwatch.runtime import materialize
from pumpwatch.sources.delimited import read_delimited_grid
from pumpwatch.sources.files import Folder, StoredFile, read_listed_files
from pumpwatch.sources.headers import HEADER_SEARCH_ROWS
from pumpwatch.sources.workbook import read_workbook_rows

# Deduplication key for loads. The same content under another feed is a separate load.
CONTENT_KEY = ("fonte", "file_hash")

# Each file is read as a single binary value, which Spark limits to this size.
MAX_FILE_BYTES = 2**31 - 2**10

# Matches the paths that Spark's file sources skip.
_HIDDEN_PATH_PATTERN = r"/[_.]|\._COPYING_(/|$)"
_PATH_BUCKETS = 2**22


@dataclass(frozen=True)
class ReadingRules:
    """Options for reading landed files. The defaults are strict; relax them to recover rejected files."""

    feeds: Sequence[str] = FEEDS
    feed_corrections: Mapping[str, str] = field(default_factory=dict)
    csv_extensions: Sequence[str] = ("csv",)
    fallback_encoding: str | None = None
    header_rows: int = HEADER_SEARCH_ROWS

    @property
    def feed(self) -> str:
        """SQL expression for a file's feed after applying ``feed_corrections``."""
        corrections = quote_all(
            name for pair in self.feed_corrections.items() for name in pair
        )
        return f"coalesce(map({corrections})[fonte], fonte)" if corrections else "fonte"

    @property
    def file_format(self) -> str:
        """SQL expression that maps a file's extension, case-insensitively, to 'csv', 'xlsx' or ''."""
        extension = r"regexp_extract(lower(file_path), r'\.([^./]*)\z', 1)"
        csv_exts = quote_all(ext.lower() for ext in self.csv_extensions)
        return f"CASE WHEN {extension} IN ({csv_exts}) THEN 'csv' WHEN {extension} = 'xlsx' THEN 'xlsx' ELSE '' END"


STRICT_RULES = ReadingRules()


def read_landing_folder(
    spark: SparkSession,
    path: str,
    feed: str,
    period: str,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Read all files under ``path``, regardless of name or size, as landed files of the given feed and period.

    Spark's file sources skip names that start with '.' or '_', so those files are read by explicit
    path. Empty files and those over ``max_file_bytes`` are listed without being opened.
    """
    folder = Folder(spark, path)
    if not folder.lists_every_name():
        raise RuntimeError(
            "Files with accented names would be missed. Start Spark with LC_ALL=C.UTF-8."
        )
    listing = folder.files()
    prefix_len = folder.absolute().rindex("/")
    metadata_only_files = [
        file for file in listing if not 0 < file.n_bytes <= max_file_bytes
    ]
    hidden_files = [
        file
        for file in listing
        if 0 < file.n_bytes <= max_file_bytes
        and re.search(_HIDDEN_PATH_PATTERN, file.path[prefix_len:])
    ]

    visible_df = _read_binary_files(spark, path).filter(f"length <= {max_file_bytes}")
    visible_df = visible_df.filter(
        f"NOT substr(path, {prefix_len + 1}) RLIKE {quote(_HIDDEN_PATH_PATTERN)}"
    )
    columns = "path", "unix_millis(modificationTime) AS modified_millis", "content"
    files_df = visible_df.selectExpr(*columns)
    if metadata_only_files:
        files_df = files_df.union(
            _create_listing_df(spark, metadata_only_files).selectExpr(
                *files_df.columns[:2], "IF(n_bytes = 0, X'', NULL)"
            )
        )
    if hidden_files:
        files_df = files_df.union(
            read_listed_files(spark, hidden_files).selectExpr(*columns)
        )
    return files_df.selectExpr(
        "path AS file_path",
        f"{quote(feed)} AS fonte",
        f"{quote(period)} AS ano_mes",
        "timestampadd(MILLISECOND, modified_millis, TIMESTAMP_NTZ '1970-01-01') AS received_at",
        "content AS file_bytes",
    )


def prefilter_by_path(files_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Keep the files whose ``file_path`` is in ``paths_df``, without shuffling their contents.

    Paths are compared by hash bucket, so false positives are possible. The buckets are few enough to broadcast.
    """
    bucket = F.pmod(F.xxhash64("file_path"), F.lit(_PATH_BUCKETS))
    buckets_df = paths_df.select(bucket.alias("wanted_bucket")).distinct()
    return files_df.join(
        F.broadcast(buckets_df), bucket == F.col("wanted_bucket"), "left_semi"
    )


def fingerprint(files_df: DataFrame) -> DataFrame:
    """Replace each file's bytes with their SHA-256 ``file_hash`` and their length ``n_bytes``."""
    return files_df.selectExpr(
        "* EXCEPT (file_bytes)",
        "sha2(file_bytes, 256) AS file_hash",
        "bigint(length(file_bytes)) AS n_bytes",
    )


def deduplicate_by_content(
    fingerprints_df: DataFrame,
    ledger_df: DataFrame,
    *extra_keys: str,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return the ``first`` file received per content key, with its ``details`` and whether it is already ``logged``."""
    logged_df = ledger_df.selectExpr(*CONTENT_KEY, "true AS logged").distinct()
    first_file = F.min(F.struct("received_at", "file_path", *details)).alias("first")
    deduplicated_df = fingerprints_df.groupBy(*CONTENT_KEY, *extra_keys).agg(first_file)
    return deduplicated_df.join(logged_df, list(CONTENT_KEY), "left").fillna(
        {"logged": False}
    )


def plan_load(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Classify each file as 'new', a 'copy' of a new file, or already 'logged', without decoding it."""
    fingerprints_df = materialize(fingerprint(files_df))
    return lookup_join(
        fingerprints_df, deduplicate_by_content(fingerprints_df, ledger_df), CONTENT_KEY
    ).selectExpr(
        "file_path",
        "fonte",
        "file_hash",
        "n_bytes",
        "CASE WHEN logged THEN 'logged' WHEN file_path = first.file_path THEN 'new' ELSE 'copy' END AS decision",
        "IF(logged, NULL, nullif(first.file_path, file_path)) AS copy_of",
    )


def filter_by_format(
    files_df: DataFrame, file_format: str, rules: ReadingRules = STRICT_RULES
) -> DataFrame:
    """Return the files that ``rules`` classify as ``file_format`` ('csv' or 'xlsx')."""
    return files_df.filter(f"{rules.file_format} = {quote(file_format)}")


def read_grid(files_df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Parse CSV files and workbooks into (``file_path``, ``row_no``, ``cells``), up to ``max_rows`` each if given."""
    return read_rows(files_df, STRICT_RULES, max_rows).filter(
        "row_no >= 0" if max_rows is None else f"row_no < {max_rows}"
    )


def read_rows(
    files_df: DataFrame, rules: ReadingRules, max_rows: int | None = None
) -> DataFrame:
    """Parse files into a cell grid using ``rules``. Each corrupt workbook yields one row with a null ``row_no``."""
    csv_grid_df = read_delimited_grid(
        filter_by_format(files_df, "csv", rules), rules.fallback_encoding, max_rows
    )
    return csv_grid_df.union(
        read_workbook_rows(filter_by_format(files_df, "xlsx", rules))
    )


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )


def _create_listing_df(spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([file._asdict() for file in files])
    )
