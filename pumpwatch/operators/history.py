"""Version history and point-in-time lookups for the municipality registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import aliased_exprs
from pumpwatch.functions.text import match_key
from pumpwatch.operators.joins import Lookup, lookup_join
from pumpwatch.operators.places import NAME_KEY, municipality_dimension


def registry_history(registry_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each municipality from the registry snapshots.

    A version ends when any attribute changes or the municipality is missing from a snapshot.
    ``valid_from`` is inclusive and ``valid_to`` is exclusive.
    """
    window = "(PARTITION BY codigo_ibge ORDER BY snapshot_date)"
    same_version_sql = f"lag(next_snapshot) OVER {window} = snapshot_date AND lag(attributes) OVER {window} = attributes"
    return (
        registry_df.filter("codigo_ibge IS NOT NULL")
        .groupBy("codigo_ibge", "snapshot_date")
        .agg(
            *aliased_exprs(
                attributes="max(struct(nome_municipio, uf_sigla, uf_nome, regiao))"
            )
        )
        .withColumn("days", _snapshot_dates(registry_df))
        .selectExpr(
            "* EXCEPT (days)",
            "get(days, int(array_position(days, snapshot_date))) AS next_snapshot",
        )
        .selectExpr("*", f"IF({same_version_sql}, 0, 1) AS starts")
        .selectExpr("*", f"int(sum(starts) OVER {window}) AS version_no")
        .groupBy("codigo_ibge", "version_no", "attributes")
        .agg(
            *aliased_exprs(
                valid_from="min(snapshot_date)",
                valid_to="max_by(next_snapshot, snapshot_date)",
            )
        )
        .select("codigo_ibge", "valid_from", "valid_to", "version_no", "attributes.*")
    )


def resolve_former_names(resolved_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Match unresolved rows whose name had exactly one code in the registry snapshot as of their week.

    Weeks before the earliest snapshot fall back to that snapshot.
    """
    historical_codes_df = (
        registry_df.groupBy(
            "snapshot_date",
            "uf_sigla",
            *aliased_exprs(nome_municipio_normalizado=match_key("nome_municipio")),
        )
        .agg(*aliased_exprs(codigo_ibge="min(codigo_ibge)", highest="max(codigo_ibge)"))
        .filter("codigo_ibge = highest")
        .drop("highest")
    )
    current_codes_df = (
        municipality_dimension(registry_df)
        .selectExpr("codigo_ibge", "true AS registered")
        .distinct()
    )
    passthrough_cols = ("data_inicial", *NAME_KEY, "produto", "preco_medio_revenda")
    as_of_snapshot_sql = (
        "coalesce(array_max(filter(days, day -> day <= data_inicial)), get(days, 0))"
    )
    unresolved_df = (
        resolved_df.filter("municipio_nao_resolvido AND data_inicial IS NOT NULL")
        .withColumn("days", _snapshot_dates(registry_df))
        .selectExpr(*passthrough_cols, f"{as_of_snapshot_sql} AS snapshot_date")
    )
    matched_df = lookup_join(
        unresolved_df, Lookup.measure(historical_codes_df), ["snapshot_date", *NAME_KEY]
    )
    return lookup_join(
        matched_df, Lookup.measure(current_codes_df), ["codigo_ibge"], "left"
    ).selectExpr(
        *passthrough_cols,
        "snapshot_date",
        "codigo_ibge",
        "registered IS NOT NULL AS still_registered",
    )


def _snapshot_dates(registry_df: DataFrame) -> Column:
    """Return the snapshot dates as a sorted array. There is at most one per day, so the array stays small."""
    return (
        registry_df.select("snapshot_date")
        .distinct()
        .agg(F.expr("sort_array(collect_list(snapshot_date))"))
        .scalar()
    )
