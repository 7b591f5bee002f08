"""Performance tests for the intermediate data stored by the anomaly stream."""

from pumpwatch.queries import streams
from pumpwatch.streaming import jobs
from tests.building import make_municipality_row, make_survey_row, write_tables


def test_prices_are_scored_from_input_table_without_intermediate_copy(
    spark, tmp_path, monkeypatch
):
    rows = [make_survey_row(price=price) for price in (5, 5, 5, 5, 5, 11)]
    folder = write_tables(
        tmp_path,
        weekly_prices=rows,
        registry_snapshots=[make_municipality_row(1, "Vila Um")],
    )
    original_zscore = jobs.anomalies.group_zscore
    input_files = []
    monkeypatch.setattr(
        jobs.anomalies,
        "group_zscore",
        lambda df: input_files.extend(df.inputFiles()) or original_zscore(df),
    )
    assert streams.stream_anomalies(spark, folder).select("z_score").collect() == [
        (2.041,)
    ]
    assert input_files and all(
        f"{jobs.ANOMALIES}_input" in file for file in input_files
    )
