"""Micro-batch tests for the streaming jobs. Each batch runs in a new query that resumes from the checkpoint."""

import uuid

import pyarrow.parquet as pq
import pytest

from pumpwatch.sources.published import PublishedTable
from pumpwatch.streaming import jobs
from pumpwatch.streaming.inbox import read_inbox, run_to_end
from tests.building import (
    make_municipality_row,
    make_raw_table,
    make_survey_row,
    week_start,
    write_tables,
)

LATER_TIMESTAMP = "2025-09-01T00:00:00+00:00"


@pytest.fixture
def deliver(spark, lake, tmp_path):
    """Return a function that writes rows to the given tables' inboxes and runs a job until they are processed."""
    history_folder = write_tables(
        tmp_path / "history", registry_snapshots=[make_municipality_row(1, "Vila Um")]
    )
    lake.adopt(history_folder, "state_map", "registry_snapshots")

    def run_job(job, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    make_raw_table(name, rows),
                    tmp_path / name / f"{uuid.uuid4()}.parquet",
                )
        run_to_end(
            job(
                *(read_inbox(spark, str(tmp_path / name), name) for name in tables),
                lake,
            )
        )

    return run_job


def test_late_rows_are_included_and_malformed_rows_are_quarantined(
    spark, lake, deliver
):
    deliver(
        jobs.state_prices,
        weekly_prices=[
            make_survey_row(price=6),
            make_survey_row(price="x"),
            make_survey_row(week_no=50),
        ],
    )
    deliver(jobs.state_prices, weekly_prices=[make_survey_row(price=7)])
    mart_df = lake.table(jobs.STATE_PRICES).read().orderBy("data_inicial")
    assert mart_df.select("preco_medio_uf", "n_municipios").collect() == [
        (6.5, 2),
        (6, 1),
    ]
    assert spark.read.parquet(f"{lake.root}/{jobs.REJECTED_ROWS}").select(
        "preco_medio_revenda"
    ).collect() == [("x",)]


def test_latest_prices_apply_revisions_and_ignore_older_weeks(lake, deliver):
    deliver(
        jobs.latest_prices,
        weekly_prices=[
            make_survey_row(price=6, week_no=3),
            make_survey_row(price=7, week_no=9),
        ],
    )
    deliver(
        jobs.latest_prices,
        weekly_prices=[
            make_survey_row(price=n, week_no=n, _ingested_at=LATER_TIMESTAMP)
            for n in (1, 3)
        ],
    )
    latest_df = jobs.read_latest_prices(lake).select(
        "latest_week", "previous_week", "price_change"
    )
    assert latest_df.collect() == [(week_start(9), week_start(3), 4)]


def test_anomaly_is_retracted_when_later_rows_lower_its_zscore(lake, deliver):
    deliver(
        jobs.price_anomalies,
        weekly_prices=[make_survey_row(price=price) for price in (5, 5, 5, 5, 5, 11)],
    )
    assert lake.table(jobs.ANOMALIES).read().count() == 1
    deliver(jobs.price_anomalies, weekly_prices=[make_survey_row(price=11)] * 3)
    assert lake.table(jobs.ANOMALIES).read().count() == 0


def test_latest_prices_append_deltas_until_they_outnumber_base_rows(lake, deliver):
    def run_batch(n_products: int, week_no: int) -> int:
        rows = [
            make_survey_row(week_no=week_no, produto=str(n)) for n in range(n_products)
        ]
        deliver(jobs.latest_prices, weekly_prices=rows)
        return lake.table(jobs.LATEST_PRICES).read().count()

    assert run_batch(5, week_no=0) == 5
    base_files = set(lake.table(jobs.LATEST_PRICES).read().inputFiles())
    assert run_batch(1, week_no=1) == 6
    assert base_files < set(lake.table(jobs.LATEST_PRICES).read().inputFiles())
    assert jobs.read_latest_prices(lake).count() == run_batch(5, week_no=2) == 5
    assert jobs.read_latest_prices(lake).orderBy(
        "produto"
    ).first().previous_week == week_start(1)


def test_new_row_rescores_only_its_product_and_week(lake, deliver, monkeypatch):
    groups = [
        {"week_no": n, "produto": product} for n in (0, 1) for product in ("GLP", "GNV")
    ]
    deliver(
        jobs.price_anomalies,
        weekly_prices=[
            make_survey_row(price=p, **g) for g in groups for p in (5, 5, 5, 5, 5, 11)
        ],
    )
    mart = lake.table(jobs.ANOMALIES)
    original_zscore = jobs.anomalies.group_zscore
    scored_counts = []
    folders_before = mart.folders()
    monkeypatch.setattr(
        jobs.anomalies,
        "group_zscore",
        lambda df: scored_counts.append(df.count()) or original_zscore(df),
    )
    deliver(
        jobs.price_anomalies, weekly_prices=[make_survey_row(price=11, **groups[0])]
    )

    assert scored_counts == [7]
    assert mart.read().count() == 3
    assert mart.folders()[str(week_start(1))] == folders_before[str(week_start(1))]


def test_margin_requires_both_feeds_and_reflects_updates_to_either(lake, deliver):
    def run_margin_batch(retail: list[dict], wholesale: list[dict]) -> list:
        deliver(jobs.retail_margin, weekly_prices=retail, wholesale_prices=wholesale)
        return [
            row.margem_absoluta
            for row in lake.table(jobs.RETAIL_MARGIN).read().collect()
        ]

    assert run_margin_batch([], [make_survey_row(preco_medio_distribuicao="5")]) == []
    assert run_margin_batch([make_survey_row(price=6)], []) == [1]
    assert run_margin_batch(
        [make_survey_row(price=8)],
        [make_survey_row(preco_medio_distribuicao="4", _ingested_at=LATER_TIMESTAMP)],
    ) == [3]


@pytest.mark.parametrize(
    ("job", "table", "figure", "expected"),
    [
        (jobs.price_anomalies, jobs.ANOMALIES, "z_score", 2.041),
        (jobs.load_quality, jobs.LOAD_QUALITY, "n_rows", 6),
    ],
)
def test_batch_that_fails_after_first_write_is_idempotent_on_retry(
    lake, deliver, monkeypatch, job, table, figure, expected
):
    original_replace = PublishedTable.replace

    def replace_then_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise OSError("stopped midway")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(PublishedTable, "replace", replace_then_fail)
        deliver(
            job,
            weekly_prices=[
                make_survey_row(price=price) for price in (5, 5, 5, 5, 5, 11)
            ],
        )
    deliver(job, weekly_prices=[])
    assert lake.table(table).read().select(figure).collect() == [(expected,)]
