"""Test the loading queries against pure-Python references, using sample and edge-case tables."""

from collections import Counter

import pytest

from pumpwatch.domain import WEEKLY_FEED
from pumpwatch.queries import loading, streams
from pumpwatch.sources.tables import LINEAGE_COLUMNS, SURVEY_COLUMNS
from tests import brute_force
from tests.building import read_rows
from tests.comparing import assert_same_rows


@pytest.fixture(params=["medium_tables", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(folder) -> list[dict]:
    return read_rows(folder, "landed_files")


@pytest.fixture
def outcomes(folder, files) -> list[dict]:
    return brute_force.load(files, read_rows(folder, "ingestion_log"))


@pytest.fixture
def loaded(outcomes) -> list[dict]:
    return [file for file in outcomes if file["status"] == "loaded"]


@pytest.mark.parametrize(
    ("query", "extension"),
    [(loading.delimited_scan, ".csv"), (loading.workbook_scan, ".xlsx")],
)
def test_delimited_and_workbook_scans(spark, folder, files, query, extension):
    matching_files = [
        file for file in files if file["file_path"].lower().endswith(extension)
    ]
    expected = [
        (file["file_path"], *row)
        for file in matching_files
        for row in enumerate(brute_force.grid(file))
    ]
    assert expected
    assert_same_rows(query(spark, folder).collect(), expected)


def test_header_detect(spark, folder, files):
    expected = [
        (file["file_path"], *brute_force.find_header(brute_force.grid(file)))
        for file in files
    ]
    assert_same_rows(loading.header_detect(spark, folder).collect(), expected)


def test_header_promote(spark, folder, files):
    expected = []
    for file in files:
        grid = brute_force.grid(file)
        header_row, columns = brute_force.find_header(grid)
        for row_no in range(header_row + 1, len(grid)) if columns else []:
            cells = dict(enumerate(grid[row_no]))
            expected += [
                (file["file_path"], row_no, i, name, cells.get(i))
                for i, name in enumerate(columns)
            ]
    assert_same_rows(loading.header_promote(spark, folder).collect(), expected)


def test_schema_drift(spark, folder, files):
    ledger = read_rows(folder, "ingestion_log")
    expected = []
    for file in files:
        schemas = [
            set(record["schema_detected"])
            for record in ledger
            if record["fonte"] == file["fonte"]
        ]
        column_counts = Counter(
            name for schema in schemas for name in schema - set(LINEAGE_COLUMNS)
        )
        baseline = {name for name, n in column_counts.items() if 2 * n > len(schemas)}
        _, columns = brute_force.find_header(brute_force.grid(file))
        for name in baseline ^ set(columns) if columns and schemas else []:
            expected.append(
                (
                    file["file_path"],
                    file["fonte"],
                    name,
                    "missing" if name in baseline else "extra",
                )
            )
    assert_same_rows(loading.schema_drift(spark, folder).collect(), expected)


def test_ingest_survey_files(spark, folder, outcomes):
    status_df = loading.ingest_survey_files(spark, folder)
    assert {file["status"] for file in outcomes} == {
        "bad_feed",
        "skipped",
        "rejected",
        "duplicate",
        "loaded",
    }
    assert_same_rows(
        status_df.collect(), [map(file.get, status_df.columns) for file in outcomes]
    )


def test_ingestion_ledger(spark, folder, loaded):
    fields = (
        "file_hash",
        "file_path",
        "fonte",
        "ano_mes",
        "header_row",
        "n_rows",
        "n_cols",
    )
    expected = [
        (*map(file.get, fields), [*file["names"], *LINEAGE_COLUMNS]) for file in loaded
    ]
    assert_same_rows(loading.ingestion_ledger(spark, folder).collect(), expected)


def test_bronze_scan(spark, folder, loaded):
    rows = [
        row for file in loaded if file["fonte"] == WEEKLY_FEED for row in file["rows"]
    ]
    expected = [
        map(row.get, [*SURVEY_COLUMNS, "_source_file", "ano_mes"]) for row in rows
    ]
    assert_same_rows(loading.bronze_scan(spark, folder).collect(), expected)


def test_ingest_restart(spark, folder, loaded):
    expected = [
        (file["fonte"], file["file_hash"], file["n_rows"], 1, file["n_rows"])
        for file in loaded
    ]
    assert_same_rows(loading.ingest_restart(spark, folder).collect(), expected)


def test_stream_file_ingest(spark, folder, loaded):
    expected = [
        map(
            file.get, ["fonte", "file_hash", "header_row", "n_rows", "n_cols", "n_rows"]
        )
        for file in loaded
    ]
    assert_same_rows(
        streams.stream_file_ingest(spark, folder).drop("file_path").collect(), expected
    )


def test_registry_flatten(spark, folder):
    pages = read_rows(folder, "registry_payloads")
    expected = [
        (page["payload_id"], *item)
        for page in pages
        for item in brute_force.parse_registry_page(page) or []
    ]
    assert_same_rows(loading.registry_flatten(spark, folder).collect(), expected)


def test_ingest_registry(spark, folder):
    expected = brute_force.registry_snapshots(read_rows(folder, "registry_payloads"))
    assert expected
    assert_same_rows(loading.ingest_registry(spark, folder).collect(), expected)


def test_replay_refused_files(spark, folder, outcomes, loaded):
    quarantined = [
        f | {"first_status": f["status"]}
        for f in outcomes
        if f["status"] in ("bad_feed", "rejected")
    ]
    corrected = [
        file | {"fonte": WEEKLY_FEED} if file["fonte"] == "semanal" else file
        for file in quarantined
    ]
    replayed = brute_force.load(
        corrected,
        read_rows(folder, "ingestion_log") + loaded,
        brute_force.lenient_grid,
        200,
    )
    expected = [
        file | {"column_names": file.get("names"), "bronze_rows": file.get("n_rows")}
        for file in replayed
    ]
    actual_df = loading.replay_refused_files(spark, folder)
    assert_same_rows(
        actual_df.collect(), [map(file.get, actual_df.columns) for file in expected]
    )
    assert any(file["status"] == "loaded" for file in expected)
