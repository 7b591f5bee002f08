"""Performance tests for building municipality documents."""

from pumpwatch.plans.export import build_municipality_documents
from tests.building import make_df


def test_documents_are_built_with_single_shuffle(spark):
    rows = [
        (1, 5, 0.1),
        (1, 5, 0.1),
        (1, 5, None),
        (1, 6, 0.1),
        (1, None, None),
        (2, 7, 0.1),
    ]
    df = make_df(
        spark,
        "codigo_ibge INT, preco_medio_revenda INT, coeficiente_variacao DOUBLE",
        rows,
    ).selectExpr(
        "*",
        "'GLP' AS produto",
        "DATE '2025-01-05' AS data_inicial",
        "'SP' AS uf_sigla",
        "'A' AS nome_municipio_ibge",
    )
    documents_df = build_municipality_documents(
        df.filter("codigo_ibge = 1"), df.filter("NOT preco_medio_revenda <=> 6")
    )
    assert (
        documents_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    (document,) = documents_df.collect()
    weeks = [week[1:] for week in document.products[0].weeks]
    assert weeks == [
        (5, 0.1, True),
        (5, None, True),
        (6, 0.1, False),
        (None, None, False),
    ]
