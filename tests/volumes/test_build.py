"""Performance tests for writing silver and gold tables partitioned by week."""

from pumpwatch.plans.warehouse import build_warehouse
from tests.building import make_municipality_row, make_survey_row, write_tables


def test_writes_many_week_partitions_without_shuffle_or_full_sort(
    lake, tmp_path, writes
):
    rows = [make_survey_row(week_no=n % 60) for n in range(120)]
    folder = write_tables(
        tmp_path / "history",
        weekly_prices=rows,
        registry_snapshots=[make_municipality_row(1, "Vila Um")],
    )
    datasets = build_warehouse(
        lake.adopt(folder, "weekly_prices", "registry_snapshots", "state_map")
    )
    assert "REBALANCE" not in next(
        write.plan for write in writes if "silver/resolve_municipality" in write.path
    )
    assert not any(write.sorts for write in writes)
    assert [
        n
        for _, n in datasets["price_dispersion"]
        .groupBy("data_inicial")
        .count()
        .collect()
    ] == [2] * 60
