"""Tests for the physical plan properties that performance at scale depends on."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest

from pumpwatch.plans.silver import Silver
from pumpwatch.queries import curation, loading, prices, quality, silver, stations
from pumpwatch.runtime import new_scratch_path, get_shared_folder

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
JIT_LIMIT_BYTES = 8000


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


@pytest.fixture(params=["small_tables", "medium_tables", "large_tables"])
def tables_of_any_size(request) -> str:
    return request.getfixturevalue(request.param)


def test_state_prices_shuffle_once_after_partial_aggregation(spark, tables_of_any_size):
    plan = get_executed_plan(prices.state_weekly_prices(spark, tables_of_any_size))
    assert plan.count("BroadcastHashJoin") == 3
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_sum", plan)
    assert "margem_media_revenda" not in plan


@pytest.mark.parametrize(
    "query",
    [prices.dispersion_ranking, curation.match_audit_sample, prices.fill_missing_weeks],
)
def test_plan_uses_partial_window_group_limit_and_single_scan(
    spark, small_tables, query
):
    plan = get_executed_plan(query(spark, small_tables))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
    assert len(re.findall(r"FileScan parquet \[data_inicial", plan)) == 1


@pytest.mark.parametrize(
    "query",
    [
        prices.survey_coverage,
        silver.resolve_former_names,
        stations.station_margin_asof,
        curation.suggest_exceptions,
        loading.delimited_scan,
        loading.registry_flatten,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, small_tables, query):
    plan = query(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("NestedLoop|Cartesian|EvalPython|InArrow|InPandas", plan)


def test_incremental_filter_is_pushed_down_to_scan(spark, tables_of_any_size, capsys):
    Silver.of_folder(spark, tables_of_any_size).loaded_between(
        start=datetime(2025, 10, 1)
    ).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(_ingested_at,2025-09-30\)",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize(
    "query",
    [
        silver.resolve_municipality,
        quality.check_price_consistency,
        stations.station_weekly_summary,
    ],
)
def test_generated_code_stays_below_jit_limit(spark, small_tables, capsys, query):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        query(spark, small_tables).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )


def test_products_are_filtered_before_parsing(spark, small_tables):
    plan_before_parsing = get_executed_plan(
        prices.ethanol_parity(spark, small_tables)
    ).partition("CollectMetrics")[2]
    assert re.search("Filter .*ETANOL HIDRATADO", plan_before_parsing)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "test")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
