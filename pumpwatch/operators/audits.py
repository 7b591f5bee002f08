"""Audits of the bronze layer and its ingestion ledger."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import aliased_exprs, quote_all
from pumpwatch.functions.text import base_name
from pumpwatch.operators.joins import lookup_join
from pumpwatch.sources.tables import LINEAGE_COLUMNS, SURVEY_COLUMNS


def profile_bronze(
    bronze: DataFrame, columns: Sequence[str] = SURVEY_COLUMNS
) -> DataFrame:
    """Profile raw columns by period: null, '-' placeholder and distinct counts, maximum length and mode."""
    agg_exprs = aliased_exprs(
        n_rows="sum(n)",
        n_null="sum(IF(value IS NULL, n, 0))",
        n_marker="sum(IF(value = '-', n, 0))",
        n_distinct="count(value)",
        max_length="max(length(value))",
        top_value="min(IF(value IS NULL, NULL, struct(-n, value))).value",
        top_count="max(IF(value IS NULL, 0, n))",
    )
    return (
        bronze.unpivot("ano_mes", list(columns), "column_name", "value")
        .groupBy("ano_mes", "column_name", "value")
        .agg(*aliased_exprs(n="count(*)"))
        .groupBy("ano_mes", "column_name")
        .agg(*agg_exprs)
    )


def reconcile_ledger(feeds: Sequence[DataFrame], ledger: DataFrame) -> DataFrame:
    """Reconcile per-file row counts in the bronze ``feeds`` with the counts recorded in the ledger."""
    file_key = ["fonte", "source_file"]
    lineage = (
        feed.selectExpr("fonte", "_source_file AS source_file", "_ingested_at")
        for feed in feeds
    )
    bronze_counts = (
        reduce(DataFrame.union, lineage)
        .groupBy(*file_key)
        .agg(
            *aliased_exprs(
                bronze_rows="count(*)", bronze_loads="count(DISTINCT _ingested_at)"
            )
        )
    )
    ledger_counts = ledger.groupBy(
        "fonte", *aliased_exprs(source_file=base_name("input_file"))
    ).agg(*aliased_exprs(ledger_records="count(*)", logged_rows="sum(n_rows)"))
    status = """CASE WHEN ledger_records = 0 THEN 'unlogged'
                     WHEN bronze_rows = logged_rows THEN 'ok'
                     WHEN bronze_rows = 0 THEN 'lost'
                     ELSE 'mismatch' END"""
    return (
        bronze_counts.join(ledger_counts, file_key, "full")
        .fillna(0)
        .selectExpr("*", f"{status} AS status")
    )


def infer_expected_columns(ledger: DataFrame) -> DataFrame:
    """Infer each feed's expected columns (``usual``): the non-lineage columns present in over half of its loads."""
    # Append a NULL sentinel to every load so the same aggregation also yields the feed's total load count.
    columns_expr = f"array_append(array_except(array_compact(schema_detected), array({quote_all(LINEAGE_COLUMNS)})), NULL)"
    column_counts = (
        ledger.groupBy("fonte", "schema_detected")
        .agg(*aliased_exprs(n="count(*)"))
        .selectExpr("fonte", "n", f"explode({columns_expr}) AS name")
        .groupBy("fonte", "name")
        .agg(*aliased_exprs(n="sum(n)"))
    )
    load_counts = column_counts.filter("name IS NULL").selectExpr(
        "fonte", "n AS n_loads"
    )
    majority_columns = "collect_list(IF(2 * n > n_loads, name, NULL))"
    return (
        lookup_join(column_counts, load_counts, ["fonte"])
        .groupBy("fonte")
        .agg(*aliased_exprs(usual=majority_columns))
    )


def detect_schema_drift(headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report missing and extra columns per file (``file_path``, ``fonte``, ``column_names``) relative to its feed."""
    drift_expr = "map('missing', array_except(usual, column_names), 'extra', array_except(column_names, usual))"
    return (
        lookup_join(headers, infer_expected_columns(ledger), ["fonte"])
        .selectExpr("file_path", "fonte", f"explode({drift_expr}) AS (drift, names)")
        .selectExpr("file_path", "fonte", "explode(names) AS column_name", "drift")
    )
