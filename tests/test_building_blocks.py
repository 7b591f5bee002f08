"""Test the generic operators against brute-force references and under data skew."""

import statistics
from collections import Counter
from itertools import pairwise, product
from random import Random
from string import ascii_lowercase

import duckdb
import pytest

from pumpwatch.operators import components, medians, similarity
from pumpwatch.operators.components import connected_components
from pumpwatch.operators.curation import name_variant_clusters
from pumpwatch.operators.groups import (
    max_row_per_group,
    top_k_with_totals,
    with_previous_value,
)
from pumpwatch.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, lookup_join
from pumpwatch.operators.sampling import stratified_sample
from pumpwatch.operators.similarity import find_similar_names
from pumpwatch.plans.silver import Silver
from pumpwatch.runtime import materialize_step
from tests.brute_force import edit_distance
from tests.building import (
    make_df,
    to_price_decimal,
    make_municipality_row,
    make_survey_row,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    facts_df = spark.range(0, 600, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 7 END AS key", "id"
    )
    lookup_df = make_df(
        spark,
        "key BIGINT, label STRING",
        [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (99, "d")],
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how).collect(),
        facts_df.join(lookup_df, ["key"], how).collect(),
    )


@pytest.mark.parametrize(("n_partitions", "value"), [(24, "0"), (1, "id")])
def test_salted_join_spreads_hot_key_for_duplicate_rows_or_single_partition(
    spark, no_broadcast, n_partitions, value
):
    facts_df = spark.range(0, 24_000, 1, n_partitions).selectExpr(
        "IF(id % 4 > 0, 0, id + 1) AS key", f"{value} AS value"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = lookup_join(facts_df, spark.range(24_000).toDF("key"), ["key"])
        rows_per_partition = Counter(
            pid
            for key, pid in joined_df.selectExpr(
                "key", "spark_partition_id()"
            ).collect()
            if key == 0
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert rows_per_partition.total() == 18_000
    assert max(rows_per_partition.values()) <= 9_000


def test_broadcast_eligibility_uses_measured_lookup_size(spark, no_broadcast):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    assert Lookup.measure(
        spark.range(10).selectExpr("repeat('x', 10) AS text")
    ).fits_broadcast
    assert not Lookup.measure(
        spark.range(10).selectExpr("repeat('x', 1000) AS text")
    ).fits_broadcast
    assert not Lookup.measure(
        spark.range(10).selectExpr("array_repeat('x', 1000) AS cells")
    ).fits_broadcast


def test_highly_compressed_registry_is_not_broadcast(spark, no_broadcast, tmp_path):
    registry = [
        make_municipality_row(1, "Vila Um"),
        *[make_municipality_row(2, "Vila Dois")] * 30_000,
    ]
    folder = write_tables(
        tmp_path, registry_snapshots=registry, weekly_prices=[make_survey_row()]
    )
    spark.conf.set(
        BROADCAST_LIMIT_SETTING,
        str(200 * (tmp_path / "registry_snapshots.parquet").stat().st_size),
    )
    resolved_df = Silver.of_folder(spark, folder).resolved
    assert (
        "SortMergeJoin" in resolved_df._jdf.queryExecution().executedPlan().toString()
    )
    assert resolved_df.select("codigo_ibge").collect() == [(1,)]


def test_max_row_per_group_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        "key STRING, a INT, b INT",
        [("k", None, 9), ("k", 1, None), ("k", 1, 2), (None, None, None)],
    )
    assert_same_rows(
        max_row_per_group(df, ["key"], ["a", "b"]).collect(),
        [("k", 1, 2), (None, None, None)],
    )


def test_top_k_with_totals_keeps_null_groups(spark):
    df = make_df(
        spark, "key STRING, score INT", [(None, 1), (None, 3), (None, 2), ("k", 5)]
    )
    top_k_df = top_k_with_totals(df, ["key"], "score DESC", 2, n="count(*)").select(
        "key", "score", "rank_no", "n"
    )
    assert_same_rows(
        top_k_df.collect(), [(None, 3, 1, 3), (None, 2, 2, 3), ("k", 5, 1, 1)]
    )


@pytest.mark.parametrize("prices_per_task", [0, 1000])
def test_single_task_and_banded_medians_are_exact(spark, monkeypatch, prices_per_task):
    monkeypatch.setattr(medians, "MAX_PRICES_PER_TASK", prices_per_task)
    rng = Random(1)
    values = [-1, 2, 2.001, 5, 99.999, 100, 9999999.999]
    groups = {
        n: [to_price_decimal(rng.choice(values)) for _ in range(n)]
        for n in range(1, 30)
    }
    df = make_df(
        spark,
        "key INT, price DECIMAL(10,3)",
        [(n, price) for n in groups for price in [*groups[n], None]],
    )
    histogram = medians.Histogram.of(df, ["key"], "price")

    expected_medians = {n: statistics.median(prices) for n, prices in groups.items()}
    expected_mads = {
        n: statistics.median(abs(price - expected_medians[n]) for price in prices)
        for n, prices in groups.items()
    }
    assert histogram.fits_task == bool(prices_per_task)
    assert dict(histogram.median().collect()) == expected_medians
    assert dict(histogram.distances().median().collect()) == expected_mads


def test_with_previous_value_crosses_block_boundaries(spark):
    times = sorted(Random(2).sample(range(200), 60))
    df = make_df(
        spark, "key INT, time INT", [(key, time) for key in (1, 2) for time in times]
    )
    actual = with_previous_value(df, ["key"], "time", "time DIV 9", "time").collect()
    assert_same_rows(
        actual,
        [
            (key, time, previous)
            for key in (1, 2)
            for previous, time in pairwise([None, *times])
        ],
    )


@pytest.mark.parametrize(
    ("max_distance", "block_pairs"), [(2, 4096), (2, 4), (1, 1), (3, 50)]
)
def test_find_similar_names_matches_brute_force(spark, max_distance, block_pairs):
    rng = Random(3)

    def generate_names() -> list[tuple]:
        infixes = (
            "".join(rng.choices("abç😀", k=rng.randrange(6))) for _ in range(150)
        )
        names = (
            rng.choice(["{}", "santa {} do sul"]).format(infix) for infix in infixes
        )
        return [(rng.choice(["SP", "SP", "RJ", None]), name) for name in names]

    left_rows = generate_names()
    right_rows = generate_names()
    pairs = {
        (s, a, b, edit_distance(a, b))
        for (s, a), (t, b) in product(left_rows, right_rows)
        if s and s == t
    }
    input_dfs = (
        make_df(spark, "state STRING, name STRING", [*rows, ("SP", None)])
        for rows in (left_rows, right_rows)
    )
    actual_df = find_similar_names(*input_dfs, ["state"], max_distance, block_pairs)
    assert_same_rows(
        actual_df.collect(), [pair for pair in pairs if pair[3] <= max_distance]
    )


@pytest.fixture
def stored_sizes(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame materialized by the similarity join and connected components."""
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize_step(df)).count())
        return materialized_df

    for module in (similarity, components):
        monkeypatch.setattr(module, "materialize_step", materialize_and_count)
    return row_counts


@pytest.mark.parametrize("template", ["{stem}{}", "{stem}{}{stem}"])
def test_long_common_affix_does_not_inflate_materialized_rows(
    spark, stored_sizes, template
):
    rng = Random(4)
    affix = "".join(rng.choices("abcdefgh ", k=200))
    variants = {"".join(rng.choices("abcdefgh", k=6)) for _ in range(1000)}
    df = make_df(
        spark,
        "state STRING, name STRING",
        [("SP", template.format(variant, stem=affix)) for variant in variants],
    )
    actual_df = find_similar_names(df, df, ["state"]).selectExpr(
        "substr(name, 201, 6)", "substr(other, 201, 6)"
    )
    reference_sql = "SELECT a, b FROM unnest($1) AS x(a), unnest($1) AS y(b) WHERE levenshtein(a, b) <= 2"
    assert_same_rows(
        actual_df.collect(), duckdb.execute(reference_sql, [list(variants)]).fetchall()
    )
    assert sum(stored_sizes) < 150 * len(variants)


def test_dense_cluster_materializes_far_fewer_edges_than_pairs(spark, stored_sizes):
    variants = [
        ("SP", f"santa {a}{b} do sul", 1) for a, b in product(ascii_lowercase, repeat=2)
    ]
    unresolved_df = make_df(
        spark,
        "uf_sigla STRING, nome_municipio_normalizado STRING, n_rows BIGINT",
        variants,
    )
    assert name_variant_clusters(unresolved_df).select(
        "cluster_size"
    ).distinct().collect() == [(676,)]
    assert max(stored_sizes) < 676**2 / 10


def test_connected_components_on_long_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(300)),
        *((leaf, 1000) for leaf in range(1001, 1050)),
        (2000, 2001),
        (2001, 2000),
        (7, 7),
    ]
    groups = connected_components(make_df(spark, "node INT, other INT", edges)).groupBy(
        "component"
    )
    members = groups.agg({"node": "collect_list"}).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == [
        [*range(300)],
        [*range(1000, 1050)],
        [2000, 2001],
    ]


def test_stratified_sample_has_exact_size_and_ignores_row_order(spark):
    rows = (
        [("big", n % 40) for n in range(100)]
        + [(None, None)] * 3
        + [("copies", 1)] * 30
    )

    def draw_sample(input_rows: list[tuple], seed: int) -> Counter:
        sample_df = stratified_sample(
            make_df(spark, "stratum STRING, item INT", input_rows), ["stratum"], 5, seed
        )
        return Counter(map(tuple, sample_df.collect()))

    sample = draw_sample(rows, seed=1)
    assert Counter((name, n) for name, _, n in sample.elements()) == {
        ("big", 100): 5,
        (None, 3): 3,
        ("copies", 30): 5,
    }
    assert sample == draw_sample(rows[::-1], seed=1) != draw_sample(rows, seed=2)


def test_duplicate_and_unique_rows_are_sampled_with_equal_probability(spark):
    half_duplicates_df = spark.range(100_000).selectExpr(
        "id DIV 100 AS stratum", "greatest(id % 100, 49) AS item"
    )
    duplicate_share = (
        stratified_sample(half_duplicates_df, ["stratum"], 10)
        .selectExpr("avg(int(item = 49))")
        .first()[0]
    )
    assert duplicate_share == pytest.approx(0.5, abs=0.02)
