"""Performance tests for detecting superseded loads."""

from pumpwatch.operators.loads import superseded_loads
from tests.building import make_df
from tests.comparing import assert_same_rows


def test_superseded_loads_shuffles_by_price_key_once(spark):
    rows = [
        ("old", 1, 1),
        ("old", 1, 1),
        ("half", 1, 1),
        ("half", 1, 2),
        ("new", 2, 1),
        ("twin", 2, 1),
    ]
    df = make_df(
        spark,
        "_source_file STRING, ingested_at INT, codigo_ibge INT",
        [*rows, ("blank", 3, None)],
    )
    df = df.selectExpr(
        "*",
        "string(ingested_at) AS _ingested_at",
        "'GLP' AS produto",
        "1 AS data_inicial",
        "5 AS preco_medio_revenda",
    )
    result_df = superseded_loads(df, df).drop("_ingested_at")
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning(codigo_ibge")
        == 1
    )
    retained_loads = [
        ("half", 2, 2, 1),
        ("new", 1, 1, 0),
        ("twin", 1, 1, 0),
        ("blank", 1, 0, 0),
    ]
    assert_same_rows(
        result_df.collect(),
        [("old", 2, 1, 1, True), *((*load, False) for load in retained_loads)],
    )
