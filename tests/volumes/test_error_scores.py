"""Performance tests for fitting the error signal scales."""

import numpy as np
import pytest

from pumpwatch.models import error_scores


def test_fit_scales_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    signal_exprs = (
        f"id % {n + 2} / 8 AS {name}" for n, name in enumerate(error_scores.SIGNALS)
    )
    signals_df = spark.range(13).selectExpr("'GLP' AS produto", *signal_exprs)
    (scales,) = error_scores.fit_scales(
        signals_df.mapInArrow(count_rows, signals_df.schema)
    ).collect()
    expected = [
        np.quantile(np.arange(13) % (n + 2) / 8, 0.9)
        for n in range(len(error_scores.SIGNALS))
    ]
    assert list(scales[1:]) == pytest.approx(expected)
    assert rows_read.value == 13
