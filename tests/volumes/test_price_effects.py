"""Performance tests for the per-row cost of computing price effects. The malformed cells are synthetic."""

import itertools
from datetime import date, timedelta

from pumpwatch.functions import cells
from pumpwatch.models import effects
from pumpwatch.operators import joins
from pumpwatch.queries import models
from pumpwatch.runtime import materialize
from tests.building import (
    make_current_prices_df,
    make_df,
    make_municipality_row,
    make_survey_row,
    write_tables,
)
from tests.comparing import assert_same_rows


def track_stored_dfs(monkeypatch, *modules) -> list:
    materialized_dfs = []
    for module in modules:
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
    return materialized_dfs


def test_rows_are_parsed_once_when_registry_is_not_broadcast(
    spark, tmp_path, no_broadcast, monkeypatch
):
    spark.conf.set(joins.BROADCAST_LIMIT_SETTING, 200)
    rows = [
        make_survey_row("VILA UM", 4),
        make_survey_row(" Víla  Dois", 9),
        make_survey_row("VILA UM", "x"),
        make_survey_row(None, 5),
    ]
    registry = [
        make_municipality_row(1, "Vila Um"),
        make_municipality_row(2, "Vila Dois"),
    ]
    folder = write_tables(tmp_path, weekly_prices=rows, registry_snapshots=registry)
    materialized_dfs = track_stored_dfs(monkeypatch, effects, joins)
    factors = models.municipality_price_effects(spark, folder).drop("produto").collect()

    assert_same_rows(factors, [(1, 1, 2 / 3), (2, 1, 1.5)])
    assert (
        sum(
            "rows_typed" in df._jdf.queryExecution().optimizedPlan().toString()
            for df in materialized_dfs
        )
        == 1
    )


def test_materializes_aggregates_instead_of_price_rows(spark, monkeypatch):
    materialized_dfs = track_stored_dfs(monkeypatch, effects)
    prices = [(code, n, 50 + code + n) for code in range(50) for n in range(100)]
    assert (
        effects.municipality_price_effects(
            make_current_prices_df(spark, prices)
        ).count()
        == 50
    )
    assert sum(df.toArrow().nbytes for df in materialized_dfs) < 4 * len(prices)


def test_supports_arbitrary_week_start_dates(spark):
    days = [
        date(1, 1, 1),
        *(date(1969, 1, 1) + timedelta(days=n) for n in range(1000)),
        date(9999, 12, 31),
    ]
    rows = [(1, "GLP", day, 1.0 + n) for n, day in enumerate(days)]
    rows += [(2, "GLP", day, 4 * price) for _, _, day, price in rows[::3]]
    current_df = make_df(
        spark,
        "codigo_ibge BIGINT, produto STRING, data_inicial DATE, preco_medio_revenda DOUBLE",
        rows,
    )
    factors = effects.municipality_price_effects(current_df).collect()
    assert_same_rows(factors, [("GLP", 1, 1002, 0.5), ("GLP", 2, 334, 2.0)])


def test_row_level_validation_matches_per_cell_validation(spark):
    samples = {
        cells.date_cell("day"): [
            "2024-02-29",
            "2025-02-29",
            " 2025-01-31",
            "2025-01-05;1",
            None,
        ],
        cells.integer_cell("stations"): [
            "12",
            "12.0",
            "12.",
            "2147483647",
            "2147483648",
            "1;5",
            "",
            None,
        ],
        cells.decimal_cell("price"): [
            "5.89",
            "999999.9999",
            "9999999.9995",
            "-5",
            "5,89",
            "5.",
            "",
            None,
        ],
        cells.timestamp_cell("loaded"): [
            "2025-01-02T03:04:05.6+00:00",
            "2025-01-02T24:00",
            "2025-01-02\n",
            None,
        ],
    }
    df = make_df(
        spark,
        ", ".join(f"{cell.source} STRING" for cell in samples),
        list(itertools.product(*samples.values())),
    )
    validation_df = df.selectExpr(
        cells.all_cells_valid(samples),
        " AND ".join(cell.acceptable for cell in samples),
    )
    assert set(validation_df.collect()) == {(True, True), (False, False)}
