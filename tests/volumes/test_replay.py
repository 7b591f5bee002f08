"""Performance tests for splitting a table into batches for stream replay."""

from pumpwatch.streaming.inbox import replay
from tests.building import make_raw_df, make_survey_row
from tests.comparing import assert_same_rows


def test_replay_writes_all_rows_without_sorting(spark, writes):
    df = make_raw_df(
        spark, "weekly_prices", [make_survey_row(price=n % 20) for n in range(30)]
    )
    replay({"weekly_prices": df}, lambda _stream: [])
    inbox_path = next(write.path for write in writes if "/inbox/" in write.path)
    assert not any(write.sorts for write in writes)
    assert_same_rows(
        spark.read.parquet(inbox_path, recursiveFileLookup=True).collect(), df.collect()
    )
