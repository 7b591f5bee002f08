"""Test that ingestion is complete, idempotent and restartable."""

from datetime import date, datetime
from pathlib import Path

import pytest

from pumpwatch.plans import ingest
from pumpwatch.plans.ingest import (
    REFUSED_SCHEMA,
    ingest_survey_files,
    reconcile_loaded_files,
    prepare_load,
)
from pumpwatch.plans.lookups import ingest_registry
from pumpwatch.runtime import get_shared_folder
from pumpwatch.sources.files import Folder
from pumpwatch.sources.lake import Lake
from pumpwatch.sources.landing import ReadingRules, read_landing_folder
from tests.building import (
    make_landed_file_row,
    make_municipality_row,
    make_raw_df,
    make_workbook,
    write_tables,
)
from tests.comparing import assert_same_rows

FIRST_CSV = "note\nESTADO,MUNICÍPIO,PRODUTO,Obs\nA,B,GLP,x\nA,B,GLP,x\n,,,\nFonte: test"
SECOND_CSV = "produto;estado;municipio\nGNV;C;D"
LANDED_FILES = [
    make_landed_file_row("in/first.csv", FIRST_CSV, period="2026"),
    make_landed_file_row("in/copy.csv", FIRST_CSV, day=2),
    make_landed_file_row("in/first.txt", FIRST_CSV, day=0),
    make_landed_file_row(
        "in/monthly.csv", FIRST_CSV, feed="mensal_revenda", period="a/b: 5%"
    ),
    make_landed_file_row("in/second.csv", SECOND_CSV, period=""),
    make_landed_file_row("in/header_only.csv", "ESTADO,MUNICIPIO,PRODUTO"),
    make_landed_file_row("in/no_header.csv", "a,b"),
    make_landed_file_row("in/other.csv", SECOND_CSV, feed="diaria"),
]
ROWS_PER_FILE = [
    ("in/first.csv", 4),
    ("in/monthly.csv", 4),
    ("in/second.csv", 1),
    ("in/header_only.csv", 0),
]


@pytest.fixture
def files(spark):
    return make_raw_df(spark, "landed_files", LANDED_FILES)


def assert_loaded_once(lake: Lake):
    actual_df = reconcile_loaded_files(lake).select(
        "file_path", "ledger_records", "logged_rows", "bronze_rows"
    )
    assert_same_rows(
        actual_df.collect(), [(path, 1, n, n) for path, n in ROWS_PER_FILE]
    )


def test_ingest_writes_lineage_ledger_and_quarantine_and_is_idempotent(lake, files):
    ingest_survey_files(files, lake, datetime(2026, 3, 1, 12))
    rerun_df = ingest_survey_files(files, lake)

    assert {row.status for row in rerun_df.collect()} == {
        "skipped",
        "rejected",
        "bad_feed",
    }
    assert_loaded_once(lake)
    row = lake.bronze("semanal_revenda").filter("_row_no = 2").first()
    assert (row.ano_mes, row._source_file, row._ingested_at) == (
        "2026",
        "first.csv",
        "2026-03-01T12:00:00+00:00",
    )
    assert (row.municipio, row.regiao, row._extra_cells) == ("B", None, [("obs", "x")])
    assert all(
        Path(record.output_path).is_dir()
        for record in lake.ledger().filter("n_rows > 0").collect()
    )
    assert_same_rows(
        lake.appended(lake.refused_files_path, REFUSED_SCHEMA)
        .select("file_path", "reason")
        .collect(),
        [
            ("in/first.txt", "unknown_extension"),
            ("in/no_header.csv", "no_readable_header"),
            ("in/other.csv", "unknown_feed"),
        ],
    )


@pytest.mark.parametrize("written", ["false", "_row_no = 2", "true"])
def test_restart_completes_interrupted_load(spark, lake, files, tmp_path, written):
    scratch_lake = Lake(spark, str(tmp_path / "rehearsal"))
    prepare_load(files, scratch_lake).write_bronze()
    spark.read.parquet(scratch_lake.journal_path).write.parquet(lake.journal_path)
    scratch_lake.bronze().filter(written).write.partitionBy("fonte", "ano_mes").parquet(
        lake.bronze_store.path
    )

    # On restart, the first file is only available as a duplicate with a different name and period.
    ingest_survey_files(files.filter("file_path <> 'in/first.csv'"), lake)
    assert_loaded_once(lake)


def test_each_landing_file_is_loaded_or_quarantined_with_correct_reason(
    spark, lake, tmp_path
):
    # The truncated workbook and the other invalid files are synthetic.
    valid_files = {
        name: f"{SECOND_CSV}{name}".encode()
        for name in ("a.csv", "_b.csv", ".c.csv", "_late/d é.csv")
    }
    invalid_files = {
        "empty_file.csv": b"",
        "too_large.csv": SECOND_CSV.encode() * 1000,
        "not_utf8.csv": FIRST_CSV.encode("latin-1"),
        "damaged_workbook.xlsx": make_workbook("")[:-30],
        "no_readable_header.xlsx": make_workbook(""),
    }
    (landing_dir := tmp_path / "landing").joinpath("_late").mkdir(parents=True)
    for name, content in (valid_files | invalid_files).items():
        (landing_dir / name).write_bytes(content)
    for _ in range(2):
        ingest_survey_files(
            read_landing_folder(
                spark, str(landing_dir), "semanal_revenda", "2026", 10_000
            ),
            lake,
        )

    assert sorted(row.municipio for row in lake.bronze().collect()) == sorted(
        f"D{name}" for name in valid_files
    )
    quarantined = lake.appended(lake.refused_files_path, REFUSED_SCHEMA).collect()
    assert_same_rows(
        [(Path(row.file_path).name, row.reason) for row in quarantined],
        [(n, Path(n).stem) for n in invalid_files],
    )


@pytest.mark.parametrize("name", ["_incoming", ".staging"])
def test_hidden_files_are_read_in_place_across_partitions(spark, tmp_path, name):
    (landing_dir := tmp_path / name).joinpath("_late").mkdir(parents=True)
    paths = [
        landing_dir / entry
        for entry in (
            "a.csv",
            "_b.csv",
            ".c [1] 5%.csv",
            "_late/d é.csv",
            "e.csv._COPYING_",
        )
    ]
    for path in paths:
        path.write_bytes(path.name.encode())
    shared_dir = Folder(spark, get_shared_folder(spark))
    names_before = shared_dir.names()

    files_df = read_landing_folder(spark, str(landing_dir), "semanal_revenda", "2026")
    rows = files_df.selectExpr(
        "file_path", "file_bytes", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (f"file:{path}", path.read_bytes()) for path in paths
    )
    assert shared_dir.names() == names_before
    assert len({row.task for row in rows}) > 1


def test_decoding_does_not_shuffle_file_bytes_or_records(
    lake, files, no_broadcast, monkeypatch
):
    original_materialize = ingest.materialize_step
    captured_dfs = []
    monkeypatch.setattr(
        ingest,
        "materialize_step",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    ingest_survey_files(files, lake)
    plan = captured_dfs[0]._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "- Exchange " in line]
    assert shuffles and all("wanted_bucket" in line for line in shuffles)
    assert_loaded_once(lake)


def test_replay_recovers_files_accepted_by_lenient_rules_and_is_idempotent(spark, lake):
    recoverable_files = [
        make_landed_file_row("deep.csv", "x;\n" * 60 + SECOND_CSV),
        make_landed_file_row("latin.csv", FIRST_CSV.encode("latin-1")),
        make_landed_file_row("text.TXT", f"{SECOND_CSV}!"),
        make_landed_file_row("feed.csv", f"{SECOND_CSV}?", feed="semanal"),
    ]
    files_df = make_raw_df(
        spark,
        "landed_files",
        [
            *LANDED_FILES,
            *recoverable_files,
            make_landed_file_row("notes.txt", "no table"),
        ],
    )
    lenient_options = {
        "csv_extensions": ["csv", "txt"],
        "fallback_encoding": "ISO-8859-1",
        "header_rows": 61,
    }
    rules = ReadingRules(
        feed_corrections={"semanal": "semanal_revenda"}, **lenient_options
    )
    ingest_survey_files(files_df, lake)
    first_run, second_run = (
        ingest.replay_refused_files(files_df, lake, rules).collect() for _ in range(2)
    )

    quarantined = dict.fromkeys(
        ["in/no_header.csv", "notes.txt"], "no_readable_header"
    ) | {"in/other.csv": "unknown_feed"}
    recovered = {file["file_path"]: "loaded" for file in recoverable_files} | {
        "in/first.txt": "skipped"
    }
    assert {
        row.file_path: row.status
        for row in first_run
        if row.file_path not in quarantined
    } == recovered
    assert {row.file_path for row in second_run} == quarantined.keys()
    assert (
        dict(ingest.get_quarantined_files(lake).select("file_path", "reason").collect())
        == quarantined
    )
    assert lake.bronze().count() == 9 + 7


def test_registry_ingest_overwrites_only_fetched_dates_and_skips_failed_fetches(
    spark, lake, tmp_path
):
    def ingest_pages(*pages: tuple[int, int, str]):
        rows = [
            {
                "payload_id": n,
                "fetched_at": datetime(2025, 1, day, hour),
                "formato": "json",
                "payload": payload,
            }
            for n, (day, hour, payload) in enumerate(pages)
        ]
        return ingest_registry(make_raw_df(spark, "registry_payloads", rows), lake)

    history = [
        make_municipality_row(1, "A", day=date(2025, 1, 1)),
        make_municipality_row(2, "B", day=date(2025, 1, 2)),
    ]
    lake.adopt(
        write_tables(tmp_path / "history", registry_snapshots=history),
        "registry_snapshots",
    )
    ingest_pages((2, 1, '[{"id": 20}]'), (3, 1, '[{"id": 30}]'), (4, 1, '[{"id": 40}]'))
    # The truncated page is synthetic.
    failed_df = ingest_pages(
        (3, 5, '[{"id": 31}]'),
        (3, 5, '[{"id": 3'),
        (4, 5, '[{"id": 41}]'),
        (4, 23, '[{"id": 42}]'),
    )

    assert failed_df.collect() == [(datetime(2025, 1, 3, 5), 2, 1)]
    snapshots_df = lake.read("registry_snapshots").selectExpr(
        "day(snapshot_date)", "codigo_ibge"
    )
    assert_same_rows(snapshots_df.collect(), [(1, 1), (2, 20), (3, 30), (4, 42)])
