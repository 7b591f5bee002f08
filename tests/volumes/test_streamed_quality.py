"""Performance tests for the intermediate data stored when backfilling daily load metrics."""

import re

from pumpwatch.operators.joins import BROADCAST_LIMIT_SETTING
from pumpwatch.queries import streams
from pumpwatch.streaming import inbox
from tests.building import make_municipality_row, make_survey_row, write_tables


def test_daily_metrics_are_backfilled_without_sorting_feed(spark, tmp_path, writes):
    rows = [
        make_survey_row(name, price)
        for name in ("VILA UM", "NOWHERE")
        for price in (5, 5, 30)
    ]
    folder = write_tables(
        tmp_path,
        weekly_prices=rows,
        registry_snapshots=[make_municipality_row(1, "Vila Um")],
    )
    assert streams.stream_quality_monitor(spark, folder).drop("load_day").collect() == [
        (6, 3, 2, 6, True)
    ]
    assert not any(write.sorts for write in writes)


def test_large_registry_join_shuffles_only_keys_and_flags(
    spark, tmp_path, no_broadcast, monkeypatch
):
    spark.conf.set(BROADCAST_LIMIT_SETTING, 200)
    rows = [
        make_survey_row(name, price)
        for name in ("VILA UM", "NOWHERE")
        for price in (5, None, 30)
    ]
    registry = [make_municipality_row(code, "Vila Um") for code in (1, 2)]
    folder = write_tables(tmp_path, weekly_prices=rows, registry_snapshots=registry)
    original_run_to_end = inbox.run_to_end
    started_queries = []
    monkeypatch.setattr(
        inbox,
        "run_to_end",
        lambda queries: started_queries.extend(queries) or original_run_to_end(queries),
    )
    assert streams.stream_quality_monitor(spark, folder).drop("load_day").collect() == [
        (9, 3, 3, 9, True)
    ]

    plan_node = started_queries[0]._jsq.streamingQuery().lastExecution().optimizedPlan()
    while plan_node.nodeName() != "RepartitionByExpression":
        plan_node = plan_node.children().head()
    shuffled_columns = set(re.findall(r"(\w+)#", plan_node.output().toString()))
    assert shuffled_columns == {
        "uf_sigla",
        "nome_municipio_normalizado",
        "_salt",
        "load_day",
        "is_implausible",
        "is_late",
    }
