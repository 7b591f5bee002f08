"""Performance tests for the per-task workload of compaction."""

from pumpwatch.plans import compaction
from pumpwatch.queries import warehouse
from pumpwatch.runtime import OPEN_FILES_SETTING, unsorted_writes
from tests.building import make_survey_row, write_tables
from tests.comparing import assert_same_rows


def test_large_partition_is_compacted_in_file_groups_without_shuffle(
    spark, lake, writes
):
    store = lake.bronze_store
    df = spark.range(0, 2400, 1, 24).selectExpr(
        "string(id) AS municipio", "'feed' AS fonte", "'2025' AS ano_mes"
    )
    df.write.partitionBy("fonte", "ano_mes").parquet(store.path)
    rows_before = lake.bronze().collect()
    small_file_bytes = max(file.n_bytes for file in store.files(store.manifest())) + 1
    report = compaction.compact_bronze(lake, small_file_bytes).first()
    assert (report.files_before, report.files_after) == (24, 5)
    assert not any("Exchange" in write.plan for write in writes)
    assert_same_rows(lake.bronze().collect(), rows_before)


def test_feed_is_imported_without_shuffle_or_sort(spark, tmp_path, writes):
    report_df = warehouse.compact_bronze(
        spark, write_tables(tmp_path, weekly_prices=[make_survey_row()] * 9)
    )
    assert report_df.select("n_rows", "files_before", "files_after").collect() == [
        (9, 4, 1)
    ]
    assert "Exchange" not in writes[0].plan and not writes[0].sorts


def test_open_file_limit_is_reset_after_last_write_and_respects_session_override(spark):
    first_context = unsorted_writes(spark)
    first_context.__enter__()
    with unsorted_writes(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(OPEN_FILES_SETTING) != "0"
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"

    session = spark.newSession()
    session.conf.set(OPEN_FILES_SETTING, "3")
    with unsorted_writes(session):
        assert session.conf.get(OPEN_FILES_SETTING) == "3"
    assert session.conf.get(OPEN_FILES_SETTING) == "3"
