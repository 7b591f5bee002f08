"""JSON export of gold marts, for dashboards and services that fetch one municipality at a time."""

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.operators.staging import PRICE_KEY
from pumpwatch.sources.lake import Lake

DOCUMENTS_PATH = "exports/municipalities"


def export_municipality_documents(lake: Lake) -> DataFrame:
    """Overwrite the JSON Lines export with municipality documents built from the published marts, and read it back."""
    dispersion, anomalies = (
        lake.table(f"gold/{name}").read()
        for name in ("price_dispersion", "price_anomalies")
    )
    return lake.table(DOCUMENTS_PATH).rebuild(
        build_municipality_documents(dispersion, anomalies), file_format="json"
    )


def build_municipality_documents(
    dispersion: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Build one document per municipality with its name and ``products``, each with sorted ``weeks`` and anomaly flags.

    Rows are deduplicated before being collected into arrays, so duplicates do not inflate a document.
    Conflicting values for a week are all kept. Both marts are unioned and shuffled once, by municipality.
    """
    price_cols = [*PRICE_KEY, "preco_medio_revenda"]
    name_cols = ("uf_sigla", "nome_municipio_ibge")
    name_aggs = aliased_exprs(**{name: f"min({name})" for name in name_cols})
    anomaly_flags = anomalies.filter(all_not_null(*price_cols)).selectExpr(
        *price_cols, "true AS is_flag"
    )
    prices = dispersion.selectExpr(
        *price_cols, *name_cols, "coeficiente_variacao", "false AS is_flag"
    )
    flagged_prices = (
        prices.unionByName(anomaly_flags, allowMissingColumns=True)
        .repartition("codigo_ibge")
        .groupBy(*price_cols, "coeficiente_variacao", "is_flag")
        .agg(*name_aggs)
        .selectExpr(
            "*",
            f"max(is_flag) OVER (PARTITION BY {', '.join(price_cols)}) AS is_anomaly",
        )
        .filter("NOT is_flag")
    )

    week_struct = "struct(data_inicial, preco_medio_revenda, coeficiente_variacao, is_anomaly IS TRUE AS is_anomaly) AS week"
    sort_keys = "data_inicial, preco_medio_revenda IS NULL, preco_medio_revenda, coeficiente_variacao IS NULL"
    weeks_sql = f"sort_array(collect_list(struct({sort_keys}, {week_struct})) FILTER (WHERE {all_not_null(*PRICE_KEY)})).week"
    products_sql = "sort_array(collect_list(struct(produto, weeks)) FILTER (WHERE size(weeks) > 0))"
    product_histories = flagged_prices.groupBy("codigo_ibge", "produto").agg(
        *name_aggs, *aliased_exprs(weeks=weeks_sql)
    )
    return product_histories.groupBy("codigo_ibge").agg(
        *name_aggs, *aliased_exprs(products=products_sql)
    )
