"""Tests for the jobs that build, validate and maintain the data lake."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from pumpwatch.domain import WEEKLY_FEED, WHOLESALE_FEED
from pumpwatch.plans import compaction, incremental, refresh, stage, warehouse
from pumpwatch.plans.ingest import ingest_survey_files
from pumpwatch.plans.lookups import load_seeds
from pumpwatch.plans.silver import Silver
from pumpwatch.queries import warehouse as queries
from pumpwatch.sources.landing import ReadingRules
from pumpwatch.sources.registry import REGISTRY_COLUMNS
from pumpwatch.sources.tables import SCHEMAS
from tests.building import (
    exception,
    make_landed_file_row,
    make_municipality_row,
    make_raw_df,
    read_rows,
    make_survey_row,
    week_start,
    write_tables,
)
from tests.comparing import assert_same_rows, connect_duckdb


@pytest.fixture
def stocked(lake, tmp_path):
    """Return a function that loads history into the lake, with 'VILA UM' as the only registered municipality."""

    def populate_lake(rows: list[dict], **extra_tables):
        tables = {
            "weekly_prices": rows,
            "registry_snapshots": [make_municipality_row(1, "Vila Um")],
            **extra_tables,
        }
        return lake.adopt(
            write_tables(tmp_path / "history", **tables), "state_map", *tables
        )

    return populate_lake


def make_survey_file_df(spark, *rows: dict, feed: str = WEEKLY_FEED):
    csv_text = "\n".join(
        ",".join(cells) for cells in [rows[0], *(row.values() for row in rows)]
    )
    return make_raw_df(
        spark, "landed_files", [make_landed_file_row("week.csv", csv_text, feed)]
    )


def load(lake, *rows: dict, run_time: datetime | None = None) -> None:
    ingest_survey_files(make_survey_file_df(lake.spark, *rows), lake, run_time)


def copy_tables_with_overrides(
    source_folder: str, target_folder: Path, **overrides: list[dict]
) -> str:
    return write_tables(
        target_folder,
        **{name: read_rows(source_folder, name) for name in SCHEMAS} | overrides,
    )


def test_failed_checks_do_not_block_gold_and_pass_after_fix(spark, stocked):
    lake = stocked(
        [
            make_survey_row(),
            make_survey_row("V. UM"),
            *[make_survey_row(produto="ÓLEO DIESEL")] * 3,
        ]
    )
    run = refresh.build_and_check(lake, datetime(2026, 1, 1))
    assert run.quality.overall_status == "fail"
    assert spark.table("gold_price_dispersion").count() == 4
    assert (
        json.loads(
            run.quality.failures.filter("check_name = 'match_rate'").first().failing_row
        )["total"]
        == 5
    )
    assert run.quality.report.first().run_at == datetime(2026, 1, 1)

    load_seeds(
        {
            "name_exceptions": make_raw_df(
                spark, "name_exceptions", [exception("v. um", 1)]
            )
        },
        lake,
    )
    run = refresh.build_and_check(lake)
    assert run.quality.overall_status == "pass"
    assert run.quality.failures.select("bad_value", "n_records").collect() == [
        ("ÓLEO DIESEL", 3)
    ]
    assert Counter(row.status for row in run.quality.report.collect()) == {
        "pass": 15,
        "warn": 1,
    }
    assert warehouse.read_published_datasets(lake)["price_dispersion"].count() == 5


def test_strict_build_fails_before_writing_gold(stocked):
    lake = stocked([make_survey_row(), make_survey_row(price="5,89")])
    with pytest.raises(Exception, match="Unreadable price row in week.csv"):
        warehouse.build_warehouse(lake, strict=True)
    assert not lake.table("gold/state_weekly_prices").exists()
    assert (
        lake.table(stage.REJECTED_PRICES).read().first().preco_medio_revenda == "5,89"
    )


def test_every_row_is_parsed_recovered_or_quarantined(stocked):
    lake = stocked(
        [
            make_survey_row(),
            make_survey_row(price="5,89"),
            make_survey_row(price="5,89", data_final="2025-02-30"),
        ]
    )
    assert (
        stage.stage_weekly_prices(lake).count()
        == stage.reprocess_quarantine(lake).count()
        == 1
    )
    unrecovered_df = (
        lake.table(stage.UNRECOVERED_PRICES)
        .read()
        .select("data_final", "_source_file", "bad_columns")
    )
    assert unrecovered_df.collect() == [("2025-02-30", "week.csv", ["data_final"])]


def test_wholesale_and_station_rows_are_quarantined_with_reason(stocked):
    valid_row = make_survey_row(
        preco_medio_distribuicao="5",
        posto_id=1,
        data_da_coleta="06/01/2025",
        valor_de_venda="6,1",
    )
    rows = [
        valid_row,
        valid_row | {"estado": "ATLANTIDA"},
        valid_row | {"preco_medio_distribuicao": "-", "valor_de_venda": "0"},
    ]
    lake = stocked([], wholesale_prices=rows, station_prices=rows)
    assert (
        stage.stage_wholesale(lake).count()
        == stage.stage_station_quotes(lake).count()
        == 1
    )
    for table, unmatched_reason in (
        (stage.REJECTED_WHOLESALE, "no_state"),
        (stage.REJECTED_STATION_ROWS, "unresolved"),
    ):
        reasons_df = lake.table(table).read().select("estado", "reason")
        assert_same_rows(
            reasons_df.collect(),
            [("ATLANTIDA", unmatched_reason), ("SERTAO ALTO", "unreadable")],
        )


@pytest.mark.parametrize(("outages", "published"), [(1, True), (2, False)])
def test_registry_ingestion_is_retried_once(
    spark, stocked, monkeypatch, outages, published
):
    errors = [OSError("storage is down")] * outages

    def flaky_ingest(*_):
        if errors:
            raise errors.pop()

    monkeypatch.setattr(refresh, "ingest_registry", flaky_ingest)
    lake = stocked([make_survey_row()])
    payloads_df = make_raw_df(spark, "registry_payloads", [])
    if published:
        refresh.weekly_refresh(payloads_df, {}, lake, retry_after_seconds=0)
    else:
        with pytest.raises(OSError, match="storage is down"):
            refresh.weekly_refresh(payloads_df, {}, lake, retry_after_seconds=0)
    assert lake.table("gold/state_weekly_prices").exists() == published


def test_upserts_are_order_independent_and_idempotent(spark, stocked):
    lake = stocked([])
    original_batch = [make_survey_row(price=9), make_survey_row(price=7, week_no=9)]
    revised_batch = [make_survey_row(price=6, _ingested_at="2025-08-01T00:00:00+00:00")]
    for batch in (revised_batch, original_batch, original_batch):
        resolved_df = Silver(lake.read).resolve(
            make_raw_df(spark, "weekly_prices", batch)
        )
        current_df = incremental.upsert_current_prices(resolved_df, lake)
    assert dict(current_df.select("data_inicial", "preco_medio_revenda").collect()) == {
        week_start(0): 6,
        week_start(9): 7,
    }
    assert current_df.count() == 2


def test_incremental_refresh_rewrites_only_affected_week_partitions(stocked):
    early_rows = [make_survey_row(week_no=0), make_survey_row(week_no=1)]
    late_rows = [make_survey_row(week_no=1), make_survey_row(data_inicial=None)]
    lake = stocked(
        early_rows
        + [row | {"_ingested_at": "2025-06-30T21:00:00-03:00"} for row in late_rows]
    )
    table = lake.table(incremental.STATE_WEEK_TOTALS)
    incremental.refresh_state_prices(lake, until=datetime(2025, 7, 1))
    before = table.folders()
    incremental.refresh_state_prices(lake)
    after = table.folders()
    incremental.refresh_state_prices(lake)

    assert {name for name in after if after[name] != before.get(name)} == {
        str(week_start(1)),
        "undated",
    }
    assert table.folders() == after
    mart_df = incremental.read_refreshed_state_prices(lake).select(
        "data_inicial", "n_municipios", "refresh_action"
    )
    assert_same_rows(
        mart_df.collect(),
        [
            (week_start(0), 1, "kept"),
            (week_start(1), 2, "updated"),
            (None, 1, "inserted"),
        ],
    )


def test_compaction_reports_every_partition(spark, awkward):
    expected = connect_duckdb(awkward).sql(
        """SELECT fonte, ano_mes, count(*), count(DISTINCT _source_file), count(DISTINCT _ingested_at), 4, 1
           FROM weekly_prices GROUP BY fonte, ano_mes"""
    )
    assert_same_rows(
        queries.compact_bronze(spark, awkward).collect(), expected.fetchall()
    )


@pytest.fixture
def fragmented(spark, lake):
    period_expr = "IF(id = 0, 'whole', IF(id % 9 = 0, '', IF(id < 99, 'a/é: 5%', '007'))) AS ano_mes"
    df = spark.range(0, 3000, 1, 200).selectExpr(
        "string(id) AS municipio", "'semanal_revenda' AS fonte", period_expr
    )
    df.write.partitionBy("fonte", "ano_mes").parquet(lake.bronze_store.path)
    return lake


def test_compaction_leaves_at_most_one_small_file_per_partition_and_keeps_source_files(
    fragmented,
):
    store = fragmented.bronze_store
    small_file_bytes = 13_000
    files = set(Path(store.path).rglob("*"))
    rows = fragmented.bronze().collect()
    compaction.compact_bronze(fragmented, small_file_bytes)

    manifest = store.manifest()
    active_files = [
        file for file in store.files(manifest) if file.name not in manifest["replaced"]
    ]
    assert set(Path(store.path).rglob("*")) == files
    assert (
        max(
            Counter(
                file.partition
                for file in active_files
                if file.n_bytes < small_file_bytes
            ).values()
        )
        == 1
    )
    assert [file.partition for file in active_files if not file.compaction] == [
        (WEEKLY_FEED, "whole")
    ]
    assert_same_rows(fragmented.bronze().collect(), rows)
    compaction.compact_bronze(fragmented, small_file_bytes)
    assert store.manifest() == manifest


def test_corrupt_compaction_output_is_not_published(fragmented, monkeypatch):
    manifest = fragmented.bronze_store.manifest()
    original_join = compaction.lookup_join
    monkeypatch.setattr(
        compaction,
        "lookup_join",
        lambda *args: original_join(*args).replace("5", "6", "municipio"),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_bronze(fragmented)
    assert fragmented.bronze_store.manifest() == manifest


def test_compaction_preserves_concurrent_load(lake, monkeypatch):
    for price in (5, 6):
        load(lake, make_survey_row(price=price))
    original_publish = lake.bronze_store.publish
    monkeypatch.setattr(
        lake.bronze_store,
        "publish",
        lambda *args: load(lake, make_survey_row(price=7)) or original_publish(*args),
    )
    compaction.compact_bronze(lake)
    assert sorted(
        row.preco_medio_revenda for row in lake.bronze(WEEKLY_FEED).collect()
    ) == ["5", "6", "7"]


def test_each_load_is_counted_once_regardless_of_timestamp_until_retracted(stocked):
    lake = stocked([make_survey_row(price=100)])
    prices = [100]

    def refresh_and_collect() -> list:
        incremental.refresh_state_prices(lake)
        return (
            incremental.read_refreshed_state_prices(lake)
            .select("preco_medio_uf", "n_municipios")
            .collect()
        )

    for price, year in [(120, 2099), (110, 2026), (130, 2026), (90, 2001)]:
        load(lake, make_survey_row(price=price), run_time=datetime(year, 1, 1))
        prices.append(price)
        assert refresh_and_collect() == [(sum(prices) / len(prices), len(prices))]
    assert (
        refresh.retract_superseded_loads(lake)
        .filter("retracted")
        .selectExpr("sum(n_rows)")
        .first()[0]
        == 4
    )
    assert refresh_and_collect() == [(120, 1)]
    assert (
        warehouse.build_warehouse(lake)["state_weekly_prices"].first().n_municipios == 1
    )
    assert lake.read("weekly_prices").count() == 5


def test_build_scans_bronze_once_and_week_filter_prunes_partitions(
    spark, stocked, monkeypatch
):
    lake = stocked(
        [*(make_survey_row(week_no=n) for n in range(3)), make_survey_row(price="x")]
    )
    original_read = lake.read
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(name: str):
        return (
            original_read(name).mapInArrow(count_rows, SCHEMAS[name])
            if name == "weekly_prices"
            else original_read(name)
        )

    monkeypatch.setattr(lake, "read", read_and_count)
    refresh.build_and_check(lake)
    assert rows_read.value == 4
    for name in ("price_dispersion", "typed_prices"):
        week_df = warehouse.read_published_datasets(lake)[name].filter(
            f"data_inicial = '{week_start(1)}'"
        )
        scan = week_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        assert week_df.count() == scan.selectedPartitions().partitionCount() == 1


def test_wholesale_files_populate_margin_mart_only_when_feed_is_enabled(spark, stocked):
    lake = stocked([make_survey_row(price=6)])
    wholesale_row = make_survey_row(preco_medio_distribuicao="5")
    files_df = make_survey_file_df(
        spark,
        wholesale_row,
        wholesale_row | {"preco_medio_distribuicao": "-"},
        feed=WHOLESALE_FEED,
    )
    assert ingest_survey_files(files_df, lake).first().status == "bad_feed"
    refresh.files_to_gold(
        files_df, lake, datetime(2026, 1, 1), ReadingRules(feeds=[WHOLESALE_FEED])
    )
    margins_df = warehouse.read_margins_with_lineage(lake).select(
        "margem_percentual", "wholesale_loaded_at", "wholesale_file_rows"
    )
    assert margins_df.collect() == [(0.2, datetime(2026, 1, 1), 2)]
    assert lake.table(stage.REJECTED_WHOLESALE).read().count() == 1


def test_column_aliases_fill_only_missing_values_and_default_state_map_is_used(lake):
    base_row = {
        "estado": "SAO PAULO",
        "municipio": "A",
        "produto": "GLP",
        "preco_medio_revenda": "",
        "b": "",
        "a": "",
    }
    overrides = [
        {"preco_medio_revenda": "1", "a": "9"},
        {"a": "2", "b": "9"},
        {"b": "3"},
        {"a": "x"},
    ]
    load(lake, *(base_row | override for override in overrides))
    parsed_df = stage.recover_renamed_columns(
        lake, dict.fromkeys("ab", "preco_medio_revenda")
    )
    result_df = parsed_df.select(
        "uf_sigla", "preco_medio_revenda", "n_recovered"
    ).orderBy("preco_medio_revenda")
    assert result_df.collect() == [("SP", 1, 0), ("SP", 2, 1), ("SP", 3, 1)]
    assert lake.table(stage.REJECTED_RENAMED_PRICES).read().first().bad_columns == [
        "preco_medio_revenda"
    ]
    assert (
        stage.recover_renamed_columns(lake, {})
        .filter("preco_medio_revenda IS NULL")
        .count()
        == 3
    )
