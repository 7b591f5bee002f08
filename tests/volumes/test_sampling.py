"""Performance tests for the number of candidate rows retained during sampling."""

from pumpwatch.operators import sampling
from tests.comparing import assert_same_rows


def test_prefiltering_candidates_does_not_change_sample(spark, monkeypatch):
    stratum_expr = (
        "CASE WHEN id < 3 THEN 'few' WHEN id % 2 = 0 THEN 'many' END AS stratum"
    )
    df = spark.range(40_000).selectExpr(stratum_expr, "IF(id % 5 = 0, 0, id) AS item")
    original_prefilter = sampling._contenders
    candidate_dfs = []
    monkeypatch.setattr(
        sampling,
        "_contenders",
        lambda *args: candidate_dfs.append(original_prefilter(*args))
        or candidate_dfs[0],
    )
    sample = sampling.stratified_sample(df, ["stratum"], 20).collect()
    assert candidate_dfs[0].select(*df.columns).distinct().count() < 1500

    monkeypatch.setattr(sampling, "_contenders", lambda hashed_df, *_: hashed_df)
    assert_same_rows(sample, sampling.stratified_sample(df, ["stratum"], 20).collect())
