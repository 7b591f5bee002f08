"""Test the models against dense least squares, synthetic data with known structure, and held-out data."""

from collections import defaultdict

import numpy as np
import pytest

from pumpwatch.models import effects, error_scores, forecast, pass_through, segments
from pumpwatch.queries import models
from pumpwatch.queries.sql import load_query
from tests.brute_force import edit_distance
from tests.building import (
    make_current_prices_df,
    exception,
    make_df,
    make_municipality_row,
    make_survey_row,
    week_start,
    write_tables,
)
from tests.comparing import assert_same_rows, connect_duckdb


def make_wholesale_df(spark, prices: dict[int, float], product: str = "GLP"):
    df = make_current_prices_df(
        spark, [(0, n, price) for n, price in prices.items()], product
    )
    return df.withColumnRenamed("preco_medio_revenda", "preco_medio_distribuicao")


def simulate_market(
    seed: int, towns: int, weeks: int
) -> tuple[list[tuple], dict[int, float]]:
    """Simulate retail and wholesale prices with gaps, zeros and pass-through of 0.2, 0.5 and 0.3 over three weeks."""
    rng = np.random.default_rng(seed)
    log_changes = rng.normal(0, 0.02, weeks)
    level = 100 * np.exp(np.cumsum(np.convolve(log_changes, [0.2, 0.5, 0.3])[:weeks]))
    prices = np.round(
        level
        * np.exp(rng.normal(0, 0.002, (towns, weeks)))
        * (rng.random((towns, weeks)) > 0.01),
        3,
    )
    retail = [
        (town, n, float(price))
        for (town, n), price in np.ndenumerate(prices)
        if rng.random() < 0.9
    ]
    return retail, {
        n: round(80 * np.exp(total), 3)
        for n, total in enumerate(np.cumsum(log_changes))
        if n != 10
    }


def test_price_effects_match_dense_least_squares(spark):
    chain = {town: [town, town + 1] for town in range(40)}
    overlapping = {
        town: [*range(50 + town % 4, 60, 1 + town % 2)] for town in range(100, 112)
    }
    components = [chain, overlapping, {200: [70, 71]}, {201: [80], 202: [80]}]
    rng = np.random.default_rng(1)
    rows = []
    expected = []
    for component in components:
        prices = [
            (town, n, round(rng.uniform(50, 150), 3))
            for town in component
            for n in component[town]
        ]
        design = [
            [town == t for t in component] + [n == m for m in range(81)]
            for town, n, _ in prices
        ]
        fitted = np.linalg.lstsq(
            np.array(design, float), np.log([row[2] for row in prices])
        )[0][: len(component)]
        expected += [
            ("GLP", t, len(component[t]), f)
            for t, f in zip(component, np.exp(fitted - fitted.mean()))
        ]
        rows += prices
    current_df = make_current_prices_df(spark, [*rows, (0, 80, 0)]).union(
        make_current_prices_df(spark, rows, product="OTHER")
    )
    assert_same_rows(effects.municipality_price_effects(current_df).collect(), expected)


def test_pass_through_matches_row_level_least_squares(spark):
    retail, costs = simulate_market(seed=2, towns=9, weeks=40)
    price = {(town, n): value for town, n, value in retail if value > 0}
    valid_keys = [
        (town, n)
        for town, n in price
        if (town, n - 1) in price and all(n - lag in costs for lag in range(4))
    ]
    design = [
        [np.log(costs[n - lag] / costs[n - lag - 1]) for lag in range(3)] + [1]
        for _, n in valid_keys
    ]
    betas = np.linalg.lstsq(
        design, [np.log(price[town, n] / price[town, n - 1]) for town, n in valid_keys]
    )[0][:3]

    feeds = {
        "GLP": costs,
        "FLAT": dict.fromkeys(costs, 80),
        "SEESAW": {n: 80 + n % 2 for n in costs},
        "BRIEF": {n: costs[n] for n in range(15, 37)},
    }
    current_df = make_current_prices_df(spark, [])
    wholesale_df = make_wholesale_df(spark, {})
    for product, feed in feeds.items():
        current_df = current_df.union(make_current_prices_df(spark, retail, product))
        wholesale_df = wholesale_df.union(make_wholesale_df(spark, feed, product))
    rank_deficient = [
        ("SP", product, len(valid_keys), None, None, None)
        for product in ("FLAT", "SEESAW")
    ]
    actual = pass_through.wholesale_pass_through(current_df, wholesale_df).collect()
    assert_same_rows(actual, [("SP", "GLP", len(valid_keys), *betas), *rank_deficient])
    assert betas == pytest.approx([0.2, 0.5, 0.3], abs=0.05)


def test_forecast_has_no_leakage_from_target_or_later_weeks(spark, tmp_path):
    retail, costs = simulate_market(seed=3, towns=6, weeks=40)

    def run_backtest(factor: float) -> list:
        current_df = make_current_prices_df(
            spark, [(town, n, price * factor ** (n >= 28)) for town, n, price in retail]
        )
        wholesale_df = make_wholesale_df(
            spark, {n: cost * factor ** (n >= 28) for n, cost in costs.items()}
        )
        rows = forecast.backtest(
            current_df, wholesale_df, str(tmp_path / str(factor))
        ).collect()
        return [
            (row.codigo_ibge, row.forecast_price)
            for row in rows
            if row.data_inicial == week_start(28)
        ]

    assert_same_rows(baseline := run_backtest(1), run_backtest(1.05))
    assert baseline


def test_forecast_falls_back_to_last_price_with_insufficient_history(spark, tmp_path):
    current_df = make_current_prices_df(spark, [(1, 0, 6), (1, 1, 7)])
    rows = forecast.backtest(
        current_df, make_wholesale_df(spark, {}), str(tmp_path / "model")
    ).collect()
    assert [row.forecast_price for row in rows] == pytest.approx([6])


def test_forecast_clips_large_price_changes_in_training(spark, tmp_path):
    current_df = make_current_prices_df(spark, [(1, n, 1.12**n) for n in range(30)])
    rows = forecast.backtest(
        current_df,
        make_wholesale_df(spark, {}),
        str(tmp_path / "model"),
        largest_move=0.05,
    ).collect()
    assert [
        row.forecast_price / float(row.last_price) for row in rows
    ] == pytest.approx([np.exp(0.05)] * 12)


def compute_segments(spark, points, **options) -> list:
    schema = "codigo_ibge BIGINT, " + ", ".join(
        f"{name} DOUBLE" for name in segments.PROFILE_PRODUCTS
    )
    profiles_df = make_df(
        spark, schema, [(code, *point) for code, point in enumerate(points)]
    )
    return segments.segment(profiles_df, **options).collect()


def assert_segmentation_quality(rows: list):
    points = np.array([row[1:5] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    sq_distances = (
        (points[:, None] - [points[labels == k].mean(axis=0) for k in range(4)]) ** 2
    ).sum(axis=2)
    quartiles = np.array_split(points[np.argsort(points[:, 0])], 4)
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.98
    assert (
        sq_distances[np.arange(len(labels)), labels].sum()
        <= sum(len(q) * q.var(axis=0).sum() for q in quartiles) + 1e-9
    )


@pytest.mark.parametrize("varying", [(1, 0, 0, 0), (0, 1, 1, 0)])
def test_segmentation_when_only_some_products_vary(spark, varying):
    points = 1 + np.random.default_rng(4).uniform(-0.1, 0.1, (200, 4)) * varying
    assert_segmentation_quality(compute_segments(spark, points))


def test_segmentation_raises_when_not_converged(spark):
    points = 1 + np.random.default_rng(4).uniform(-0.1, 0.1, (200, 4))
    with pytest.raises(RuntimeError, match="not settled"):
        compute_segments(spark, points, max_passes=1)


def test_fewer_distinct_points_than_segments(spark):
    rows = compute_segments(spark, [(0.9, 1.1, 1.0, 1.0), (1.1, 0.7, 1.0, 1.0)] * 15)
    assert len({row[1:] for row in rows}) == len({row.segment for row in rows}) == 2


def test_name_matcher_meets_edit_distance_baseline_on_held_out_labels(
    spark, large_tables
):
    registry_by_state = defaultdict(list)
    for code, _, key, state, *_ in (
        connect_duckdb(large_tables)
        .sql(load_query("municipality_dimension"))
        .fetchall()
    ):
        if code is not None:
            registry_by_state[state].append((key, code))
    rows = models.learned_name_matcher(spark, large_tables).collect()
    for row in rows:
        assert (row.predicted_code is None) == (row.confidence is None)
        assert row.predicted_code in {
            None,
            *(code for _, code in registry_by_state[row.uf_sigla]),
        }
        assert 0 <= (row.confidence or 0) <= 1

    labels = [row for row in rows if row.origin == "dictionary"]
    nearest = [
        min(
            (edit_distance(r.name_key, key), code)
            for key, code in registry_by_state[r.uf_sigla]
            if key
        )
        for r in labels
    ]
    baseline_correct = sum(
        code == row.known_code for row, (_, code) in zip(labels, nearest)
    )
    assert len(labels) >= 100
    assert (
        sum(row.predicted_code == row.known_code for row in labels)
        >= baseline_correct
        > 0
    )


def test_name_matcher_has_no_label_leakage(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        registry_snapshots=[
            make_municipality_row(1, "Santa Tivoranga"),
            make_municipality_row(2, "Santa Bujaremi do Sul"),
        ],
        name_exceptions=[
            exception("sta. tivoranga", 1),
            exception("nothing alike", 2),
            exception("unknown code", 9),
        ],
        weekly_prices=[make_survey_row("STA. BUJAREMY")],
    )
    assert_same_rows(
        models.learned_name_matcher(spark, folder)
        .select("origin", "name_key", "predicted_code")
        .collect(),
        [
            ("dictionary", "sta. tivoranga", 1),
            ("dictionary", "nothing alike", None),
            ("unresolved", "sta. bujaremy", 2),
        ],
    )


def test_injected_errors_rank_first_for_review(spark, tmp_path):
    rng = np.random.default_rng(5)

    def make_row(town: int, week: int, scale: float = 1, **overrides) -> dict:
        price = scale * (5.5 + town / 30) * rng.normal(1, 0.005)
        price_bounds = {
            "preco_minimo_revenda": f"{price * 0.97:.3f}",
            "preco_maximo_revenda": f"{price * 1.03:.3f}",
        }
        return make_survey_row(
            f"TOWN {town}", f"{price:.3f}", week, **price_bounds | overrides
        )

    # These data entry errors are synthetic.
    error_rows = [
        make_row(1, 3, scale=10),
        make_row(2, 4, preco_medio_revenda="58.000"),
        make_row(3, 5, preco_medio_revenda="0"),
        make_row(4, 6, preco_medio_revenda="-5.6"),
        make_row(5, 7, preco_minimo_revenda="5.9", preco_maximo_revenda="5.4"),
        make_row(6, 8, scale=1.25),
        make_row(7, 9, data_final="2025-01-01"),
        make_row(99, 8, preco_medio_revenda="0.6"),
    ]
    normal_rows = [make_row(town, n) for town in range(30) for n in range(20)] + [
        make_row(1, 0, data_inicial=None, estado=None)
    ]
    folder = write_tables(
        tmp_path,
        weekly_prices=normal_rows
        + [row | {"_source_file": "errors.csv"} for row in error_rows],
        registry_snapshots=[
            make_municipality_row(town, f"Town {town}") for town in range(30)
        ],
    )
    ranked = models.learned_error_scores(spark, folder).orderBy("review_rank").collect()
    assert len(ranked) == len(normal_rows) + len(error_rows)
    assert {row._source_file for row in ranked[: len(error_rows)]} == {"errors.csv"}
    for row in ranked:
        assert row.review_rank == 1 + sum(
            other.error_score > row.error_score for other in ranked
        )


def test_product_scale_shrinkage_decreases_smoothly_with_sample_size(spark):
    rows = [("0", 0.01)] * 20_000 + [
        (str(n), 0.5) for n in (1, 99, 100, 101, 1000) for _ in range(n)
    ]
    signals_df = make_df(spark, "produto STRING, x DOUBLE", rows)
    signals_df = signals_df.selectExpr(
        "produto", *(f"x AS {name}" for name in error_scores.SIGNALS)
    )
    scales = dict(
        error_scores.fit_scales(signals_df)
        .selectExpr("int(produto)", "period_scale")
        .collect()
    )
    assert scales[1] < 0.02 and scales[1000] > 0.45
    assert scales[100] - scales[99] == pytest.approx(
        scales[101] - scales[100], rel=0.05
    )
