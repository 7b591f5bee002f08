"""Boundary and edge case tests for the price rules."""

import statistics
from decimal import Decimal
from itertools import count
from random import Random

import pytest

from pumpwatch.operators import anomalies, checks, clipping, series
from pumpwatch.queries import prices
from tests.building import (
    make_current_prices_df,
    make_df,
    to_price_decimal,
    make_municipality_row,
    make_survey_row,
    week_start,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes input tables with 'VILA UM' registered in both states."""
    registry = [
        make_municipality_row(1, "Vila Um"),
        make_municipality_row(2, "Vila Um", "RJ"),
    ]
    return lambda rows, **extra_tables: write_tables(
        tmp_path, weekly_prices=rows, registry_snapshots=registry, **extra_tables
    )


def test_national_mean_averages_rows_not_states(spark, tables):
    rows = [
        make_survey_row(price=6),
        make_survey_row(price=6.2),
        make_survey_row(price=6.4),
        make_survey_row(price=7, estado="RIBEIRA"),
    ]
    folder = tables(
        [
            make_survey_row(data_inicial=None),
            make_survey_row(produto=None),
            *rows,
            make_survey_row("ELSEWHERE", 9),
        ]
    )
    national_df = prices.national_price_series(spark, folder).select(
        "data_inicial", "produto", "preco_medio_brasil"
    )
    assert national_df.collect() == [
        (week_start(0), "GASOLINA COMUM", 6.4),
        (week_start(0), None, 6),
        (None, "GASOLINA COMUM", 6),
    ]


def test_anomalies_require_six_prices_and_nonzero_stddev(spark, tables):
    groups = [[5, 5, 5, 5, 5, 11], [5, 5, 5, 5, 11], [6.1] * 7, [5] * 8 + [1]]
    folder = tables(
        [
            make_survey_row(price=price, week_no=n)
            for n, group in enumerate(groups)
            for price in group
        ]
    )
    assert [row.z_score for row in prices.price_anomalies(spark, folder).collect()] == [
        -2.667,
        2.041,
    ]
    assert prices.price_anomalies(spark, folder, threshold=1.789).count() == 3
    zero_variance_row = (
        prices.group_zscore(spark, folder).filter("preco_medio_revenda = 6.1").first()
    )
    assert (zero_variance_row.desvio_produto_semana, zero_variance_row.z_score) == (
        0,
        None,
    )


def test_margins_round_exactly_and_handle_zero_cost_and_overflow(spark, tables):
    retail = {0: [6], 1: [6], 2: [6.001, 6.002], 3: [None], 4: [9999999], 5: [6]}
    costs = {0: "5", 1: "0", 2: "8", 3: "5", 4: "-5"}
    folder = tables(
        [
            make_survey_row(price=price, week_no=n)
            for n in retail
            for price in retail[n]
        ],
        wholesale_prices=[
            make_survey_row(week_no=n, preco_medio_distribuicao=cost)
            for n, cost in costs.items()
        ],
    )
    margins_df = (
        prices.retail_margin(spark, folder)
        .orderBy("data_inicial")
        .select("margem_absoluta", "margem_percentual")
    )
    assert margins_df.collect() == [
        (1, 0.2),
        (6, None),
        (Decimal("-1.998"), -0.2498),
        (None, None),
        (None, None),
    ]


def test_price_at_exactly_three_sigma_is_not_clipped(spark):
    boundary_prices = [6.1] * 17 + [6.1 - 0.003, 6.1 + 0.003]
    masked_outlier_prices = [6] * 30 + [6.1] * 30 + [7, 600]
    rows = [
        (code, n, price)
        for n, group in enumerate([boundary_prices, masked_outlier_prices, [5]])
        for code, price in enumerate(group)
    ]
    clipped_df = clipping.clipped_anomalies(make_current_prices_df(spark, rows))
    assert_same_rows(
        clipped_df.select("preco_medio_revenda", "round_no").collect(),
        [(to_price_decimal(600), 1), (to_price_decimal(7), 2)],
    )


@pytest.mark.parametrize("end_prices", [2, 100])
def test_clipping_matches_reference_implementation_for_any_tail_size(spark, end_prices):
    rng = Random(1)
    rows = [
        (code, code % 3, round(6 + rng.gauss(0, 0.05) / rng.random() ** 0.7, 2))
        for code in range(450)
    ]
    expected = []
    for group in (
        {code: price for code, n, price in rows if n == week_no} for week_no in range(3)
    ):
        for round_no in count(1):
            mean, stddev = statistics.mean(group.values()), statistics.stdev(
                group.values()
            )
            if not (
                outliers := [
                    code
                    for code, price in group.items()
                    if abs(price - mean) > 3 * stddev
                ]
            ):
                break
            expected += [
                (code, round_no, (group.pop(code) - mean) / stddev) for code in outliers
            ]
    clipped_df = clipping.clipped_anomalies(
        make_current_prices_df(spark, rows), end_prices=end_prices
    )
    assert_same_rows(
        clipped_df.select("codigo_ibge", "round_no", "z_score").collect(), expected
    )


def test_streak_ends_at_gap_or_direction_change(spark):
    scores = [
        (0, 2.0),
        (1, 3.0),
        (1, 2.5),
        (2, 2.1),
        (3, -2.0),
        (4, 2.0),
        (6, 2.0),
        (7, 2.0),
    ]
    schema = "codigo_ibge BIGINT, produto STRING, data_inicial DATE, z_score DOUBLE"
    streaks_df = anomalies.anomaly_streaks(
        make_df(spark, schema, [(1, "GLP", week_start(n), z) for n, z in scores])
    )
    assert streaks_df.collect() == [
        (1, "GLP", "high", week_start(0), week_start(2), 3, 3.0)
    ]


def test_price_jump_must_exceed_ten_percent(spark):
    latest_prices = {1: (4, 6.6), 2: (4, 6.601), 3: (9, 60)}
    rows = [(code, n, 6) for code in latest_prices for n in range(4)] + [
        (code, *latest_prices[code]) for code in latest_prices
    ]
    assert [
        row.codigo_ibge
        for row in series.price_jumps(make_current_prices_df(spark, rows)).collect()
    ] == [2]


def test_chained_index_ignores_new_municipalities_and_price_levels(spark):
    rows = [(1, 0, 5), (1, 1, 5.5), (2, 1, 50), (2, 3, 100), (3, 4, 1), (1, 4, 9)]
    index_df = series.chained_price_index(make_current_prices_df(spark, rows)).select(
        "data_inicial", "n_matched", "price_index"
    )
    expected = [
        (week_start(0), 0, 100.0),
        (week_start(1), 1, 110.0),
        (week_start(3), 1, 220.0),
        (week_start(4), 0, 220.0),
    ]
    assert_same_rows(index_df.collect(), expected)


def test_price_range_bounds_are_inclusive(spark):
    failing = [
        ("GLP", 39.999),
        ("GLP", 200.001),
        ("GNV", -0.001),
        ("GNV", 20.001),
        ("GLP P13", 100),
    ]
    passing = [("GLP", 40), ("GLP", 200), ("GNV", 0), ("GNV", 20), (None, 999)]
    rows = [(product, to_price_decimal(price)) for product, price in failing + passing]
    violations_df = checks.check_price_range(
        make_df(spark, "produto STRING, preco_medio_revenda DECIMAL(10,3)", rows)
    )
    assert_same_rows(violations_df.collect(), rows[: len(failing)])


@pytest.mark.parametrize(
    ("total", "unresolved", "expected"),
    [(100, 2, []), (100, 3, [(100, 3)]), (0, 0, [])],
)
def test_match_rate_check_allows_up_to_two_percent_unresolved(
    spark, total, unresolved, expected
):
    resolved_df = spark.range(total).selectExpr(
        f"IF(id < {unresolved}, NULL, id) AS codigo_ibge"
    )
    assert checks.check_match_rate(resolved_df).collect() == expected
