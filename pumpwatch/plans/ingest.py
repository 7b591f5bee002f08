"""Ingest landed survey files into bronze, exactly once per file hash and feed.

A load appends to three tables in order: the journal (files about to be written), bronze, and the
ledger (files fully loaded). A file that is in the journal but not in the ledger belongs to an interrupted
run. The next run that receives the file appends the rows missing from bronze and records it in the ledger.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs, quote, quote_all
from pumpwatch.functions.text import base_name
from pumpwatch.operators.joins import Lookup, lookup_join, null_safe_join
from pumpwatch.runtime import run_concurrently, materialize, materialize_step, utc_now
from pumpwatch.sources.bronze import CELL_COLUMNS
from pumpwatch.sources.delimited import IS_UTF8
from pumpwatch.sources.headers import extract_data_rows, detect_headers, with_row_counts
from pumpwatch.sources.lake import Lake
from pumpwatch.sources.landing import (
    CONTENT_KEY,
    STRICT_RULES,
    ReadingRules,
    fingerprint,
    deduplicate_by_content,
    prefilter_by_path,
    read_rows,
)
from pumpwatch.sources.tables import LINEAGE_COLUMNS, PARTITION_COLUMNS, string_schema

JOURNAL_COLUMNS = (*CONTENT_KEY, "input_file", "ano_mes")
REFUSED_SCHEMA = string_schema(
    "file_path", "fonte", "ano_mes", "file_hash", "reason", "refused_at"
)

_FILE_KEY = ("file_path", "file_hash")
_IS_REFUSED = "status IN ('bad_feed', 'rejected')"
_N_COLS = f"size(column_names) + {len(LINEAGE_COLUMNS)}"


def ingest_survey_files(
    files: DataFrame,
    lake: Lake,
    run_time: datetime | None = None,
    rules: ReadingRules = STRICT_RULES,
) -> DataFrame:
    """Load the landed ``files`` that have not been ingested yet and return every file's status.

    The status is 'bad_feed', 'skipped' (already in the ledger), 'rejected' (no header found), 'duplicate'
    (an earlier file in this run has the same content) or 'loaded'. Refused files never fail the run. Rows are
    timestamped with ``run_time``, unless ``files`` has a ``loaded_at`` column of ISO timestamps.
    """
    return prepare_load(files, lake, run_time, rules).complete()


def get_quarantined_files(lake: Lake) -> DataFrame:
    """Return the currently quarantined files, each with its ``first_reason`` and latest ``reason``."""
    released = lake.appended(lake.released_files_path, string_schema(*_FILE_KEY))
    quarantined = null_safe_join(
        lake.appended(lake.refused_files_path, REFUSED_SCHEMA),
        released,
        _FILE_KEY,
        "left_anti",
    )
    reason_aggs = aliased_exprs(
        first_reason="min_by(reason, refused_at)", reason="max_by(reason, refused_at)"
    )
    return quarantined.groupBy(*_FILE_KEY).agg(*reason_aggs)


def replay_refused_files(
    files: DataFrame, lake: Lake, rules: ReadingRules, run_time: datetime | None = None
) -> DataFrame:
    """Reprocess the quarantined subset of the landed ``files`` with more permissive ``rules``.

    Returns their new status and their ``first_status``. Files that are no longer refused are released from quarantine.
    """
    first_status = "IF(bool_or(first_reason = 'unknown_feed'), 'bad_feed', 'rejected')"
    quarantined = materialize(get_quarantined_files(lake))
    paths = quarantined.groupBy("file_path").agg(
        *aliased_exprs(first_status=first_status)
    )
    statuses = prepare_load(files, lake, run_time, rules, only=paths).complete()
    released = quarantined.join(
        statuses.filter(f"NOT {_IS_REFUSED}"), "file_path", "left_semi"
    ).select(*_FILE_KEY)
    released.write.mode("append").parquet(lake.released_files_path)
    return statuses.join(paths, "file_path")


def reconcile_loaded_files(lake: Lake) -> DataFrame:
    """Compare ledger entries with the actual bronze row counts for each feed and file hash loaded into this lake."""
    ledger_aggs = aliased_exprs(
        file_path="min(input_file)",
        header_row="min(header_row_detected)",
        n_cols="min(n_cols)",
        column_names=f"min(slice(schema_detected, 1, n_cols - {len(LINEAGE_COLUMNS)}))",
        ledger_records="count(*)",
        logged_rows="sum(n_rows)",
    )
    ledger_summary = lake.ledger().groupBy(*CONTENT_KEY).agg(*ledger_aggs)
    bronze_counts = (
        lake.bronze()
        .groupBy("fonte", *aliased_exprs(file_hash="_file_hash"))
        .agg(*aliased_exprs(bronze_rows="count(*)"))
    )
    return ledger_summary.join(bronze_counts, list(CONTENT_KEY), "full").fillna(
        0, ["ledger_records", "logged_rows", "bronze_rows"]
    )


@dataclass(frozen=True)
class PreparedLoad:
    """A batch of decoded and classified files, ready to be written to the lake."""

    lake: Lake
    run_at: str
    grid: DataFrame
    accepted: Lookup
    statuses: DataFrame
    n_new: int
    resumed_periods: list[str]

    def complete(self) -> DataFrame:
        """Run all writes and return every file's status."""
        run_concurrently(self.lake.spark, self.write_bronze, self.quarantine_refused)
        self.write_ledger()
        return self.statuses.drop("flaw")

    def write_bronze(self) -> None:
        """Record the accepted files in the journal, then append their rows that are not yet in bronze."""
        if self.n_new:
            journal_entries = self.accepted.rows.filter("NOT resumed").select(
                *JOURNAL_COLUMNS
            )
            journal_entries.write.mode("append").parquet(self.lake.journal_path)
        if self.n_new or self.resumed_periods:
            new_rows = self._without_stored_rows(self._bronze_rows()).hint(
                "rebalance", *PARTITION_COLUMNS
            )
            new_rows.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(
                self.lake.bronze_store.path
            )

    def write_ledger(self) -> None:
        """Append one audit record per accepted file, marking its load as committed."""
        if not (self.n_new or self.resumed_periods):
            return
        bronze_root = quote(self.lake.bronze_store.path)
        partition_path = f"concat({bronze_root}, '/fonte=', fonte, '/ano_mes=', {_escape_partition_value('ano_mes')})"
        self.accepted.rows.selectExpr(
            "file_hash",
            "loaded_at AS logged_at",
            "input_file",
            "fonte",
            "ano_mes",
            "header_row AS header_row_detected",
            "n_rows",
            f"{_N_COLS} AS n_cols",
            f"concat(column_names, array({quote_all(LINEAGE_COLUMNS)})) AS schema_detected",
            f"{partition_path} AS output_path",
        ).write.mode("append").parquet(self.lake.ledger_path)

    def quarantine_refused(self) -> None:
        """Record each refused file once per reason."""
        refused = self.statuses.filter(_IS_REFUSED).selectExpr(
            "file_path",
            "fonte",
            "ano_mes",
            "file_hash",
            "coalesce(flaw, 'no_readable_header') AS reason",
            f"{quote(self.run_at)} AS refused_at",
        )
        existing = self.lake.appended(self.lake.refused_files_path, REFUSED_SCHEMA)
        refused = null_safe_join(
            refused, existing, ["file_path", *CONTENT_KEY, "reason"], "left_anti"
        )
        refused.hint("rebalance").write.mode("append").parquet(
            self.lake.refused_files_path
        )

    def _bronze_rows(self) -> DataFrame:
        """Map each data row's raw cells to columns using its file's header, and add lineage columns."""
        extra_cells = "transform(extra_positions, i -> named_struct('name', column_names[i], 'value', get(cells, i)))"
        return extract_data_rows(self.grid, self.accepted).selectExpr(
            *(
                f"get(cells, positions[{i}]) AS {name}"
                for i, name in enumerate(CELL_COLUMNS)
            ),
            "loaded_at AS _ingested_at",
            f"{base_name('input_file')} AS _source_file",
            "file_hash AS _file_hash",
            "row_no AS _row_no",
            f"IF(size(extra_positions) > 0, {extra_cells}, NULL) AS _extra_cells",
            *PARTITION_COLUMNS,
        )

    def _without_stored_rows(self, rows: DataFrame) -> DataFrame:
        """Exclude rows written by an interrupted run. Scans only the journaled bronze partitions, and only on resume."""
        if not self.resumed_periods:
            return rows
        bronze = self.lake.bronze().filter(
            f"ano_mes IN ({quote_all(self.resumed_periods)})"
        )
        resumed_files = self.accepted.part(
            "resumed", "fonte", "file_hash AS _file_hash"
        )
        existing = lookup_join(
            bronze, resumed_files, ["fonte", "_file_hash"], "left_semi"
        )
        return rows.join(
            existing, ["fonte", "_file_hash", "_row_no"], "left_anti"
        ).select(*rows.columns)


def prepare_load(
    files: DataFrame,
    lake: Lake,
    run_time: datetime | None = None,
    rules: ReadingRules = STRICT_RULES,
    only: DataFrame | None = None,
) -> PreparedLoad:
    """Fingerprint the files, deduplicate them by content, decode the new ones and assign each file a status. ``only``
    limits the load to the given paths. File bytes are never shuffled, and the lake is not written to yet. ``run_time`` is in UTC.
    """
    run_at = _to_utc_iso(run_time or utc_now())
    fingerprints = _fingerprint_files(
        files if only is None else prefilter_by_path(files, only), run_at, rules
    )
    fingerprints = materialize(
        fingerprints
        if only is None
        else fingerprints.join(only, "file_path", "left_semi")
    )
    candidates = fingerprints.filter("flaw IS DISTINCT FROM 'unknown_feed'")
    ledger = lake.read("ingestion_log")
    unique_files = Lookup.measure(
        deduplicate_by_content(
            candidates, ledger, "format", details=["ano_mes", "loaded_at"]
        )
    )
    pending = unique_files.part("NOT logged", *CONTENT_KEY, "format", "first.*")
    # Materialize as Parquet so that even a single large file's rows can be split across tasks.
    grid = materialize_step(read_rows(prefilter_by_path(files, pending.rows), rules))
    corrupt_files = pending.rows.join(
        grid.filter("row_no IS NULL"), "file_path", "left_semi"
    )
    decoded = with_row_counts(detect_headers(grid, rules.header_rows), grid).join(
        pending.rows, "file_path"
    )
    readable_files, metrics = Lookup.measure_with(
        _with_column_positions(_select_readable_contents(decoded, lake)),
        n_new="count_if(accepted AND NOT resumed)",
        resumed_periods="collect_set(IF(accepted AND resumed, ano_mes, NULL))",
    )
    return PreparedLoad(
        lake=lake,
        run_at=run_at,
        grid=grid,
        accepted=readable_files.part("accepted", "*"),
        statuses=_assign_file_statuses(
            fingerprints, unique_files, readable_files, corrupt_files
        ),
        n_new=metrics["n_new"],
        resumed_periods=list(metrics["resumed_periods"]),
    )


def _fingerprint_files(files: DataFrame, run_at: str, rules: ReadingRules) -> DataFrame:
    """Return each file's hash, corrected feed, ``format``, load time and any ``flaw`` detectable without decoding."""
    flaw_expr = f"""CASE WHEN fonte NOT IN ({quote_all(rules.feeds)}) THEN 'unknown_feed'
                    WHEN format = '' THEN 'unknown_extension'
                    WHEN file_bytes IS NULL THEN 'too_large'
                    WHEN length(file_bytes) = 0 THEN 'empty_file'
                    WHEN format = 'csv' AND {not rules.fallback_encoding} AND NOT {IS_UTF8} THEN 'not_utf8' END"""
    load_time = F.col("loaded_at") if "loaded_at" in files.columns else F.lit(run_at)
    metadata_columns = {
        "fonte": F.expr(rules.feed),
        "format": F.expr(rules.file_format),
        "loaded_at": load_time,
    }
    return fingerprint(
        files.withColumns(metadata_columns).withColumn("flaw", F.expr(flaw_expr))
    )


def _select_readable_contents(decoded: DataFrame, lake: Lake) -> DataFrame:
    """Flag one file format per content key as accepted. Resumed files keep their journaled name and period."""
    journal = lake.appended(lake.journal_path, string_schema(*JOURNAL_COLUMNS))
    journal_entries = journal.selectExpr(
        *CONTENT_KEY, "struct(input_file, ano_mes) AS begun"
    )
    arrival_rank = f"row_number() OVER (PARTITION BY {', '.join(CONTENT_KEY)} ORDER BY received_at, file_path)"
    return decoded.join(journal_entries, list(CONTENT_KEY), "left").selectExpr(
        "* EXCEPT (ano_mes, begun)",
        "coalesce(begun.ano_mes, ano_mes) AS ano_mes",
        "coalesce(begun.input_file, file_path) AS input_file",
        "begun IS NOT NULL AS resumed",
        f"{arrival_rank} = 1 AS accepted",
    )


def _with_column_positions(headers: DataFrame) -> DataFrame:
    """Compute, once per file, the index of each bronze column (-1 if missing) and of any extra columns."""
    positions_expr = f"transform(array({quote_all(CELL_COLUMNS)}), name -> int(array_position(column_names, name)) - 1)"
    with_positions = headers.selectExpr("*", f"{positions_expr} AS positions")
    return with_positions.selectExpr(
        "*",
        "array_except(sequence(0, size(column_names) - 1), positions) AS extra_positions",
    )


def _assign_file_statuses(
    fingerprints: DataFrame,
    unique_files: Lookup,
    readable_files: Lookup,
    corrupt_files: DataFrame,
) -> DataFrame:
    join_keys = (*CONTENT_KEY, "format")
    decoded = readable_files.part(
        "true",
        *join_keys,
        "IF(accepted, file_path, NULL) AS loaded_path",
        "header_row",
        "n_rows",
        f"{_N_COLS} AS n_cols",
    )
    flagged = lookup_join(
        fingerprints,
        unique_files.part("logged", *join_keys, "logged"),
        join_keys,
        "left",
    )
    flagged = flagged.join(
        corrupt_files.select(*join_keys, *aliased_exprs(is_damaged="true")),
        list(join_keys),
        "left",
    )
    return lookup_join(flagged, decoded, join_keys, "left").selectExpr(
        "file_path",
        "fonte",
        "ano_mes",
        "file_hash",
        """CASE WHEN flaw = 'unknown_feed' THEN 'bad_feed'
                WHEN logged THEN 'skipped'
                WHEN header_row IS NULL THEN 'rejected'
                WHEN file_path = loaded_path THEN 'loaded'
                ELSE 'duplicate' END AS status""",
        *(
            f"IF(file_path = loaded_path, {name}, NULL) AS {name}"
            for name in ("header_row", "n_rows", "n_cols")
        ),
        "IF(is_damaged, coalesce(flaw, 'damaged_workbook'), flaw) AS flaw",
    )


def _to_utc_iso(timestamp: datetime) -> str:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    ).isoformat()


def _escape_partition_value(label: str) -> str:
    """Return a SQL expression that escapes a partition value the way Spark does in directory names."""
    reserved_chars = r"[\x01-\x1f\x22#%\x27*/:=?\\\x7f{\[\]^]"
    escaped = f"transform(split({label}, ''), c -> IF(c RLIKE r'{reserved_chars}', printf('%%%02X', ascii(c)), c))"
    return f"IF({label} = '', '__HIVE_DEFAULT_PARTITION__', array_join({escaped}, ''))"
