"""Tools for curating the exception dictionary: report unmatched names, diagnose the causes and suggest fixes."""

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import all_not_null, aliased_exprs, quote
from pumpwatch.functions.stats import exceeds_percent
from pumpwatch.functions.text import match_key
from pumpwatch.operators.checks import (
    MAX_UNRESOLVED_PERCENT,
    check_unique,
    tag_violations,
)
from pumpwatch.operators.components import connected_components, contract_to_stars
from pumpwatch.operators.joins import Lookup, lookup_join
from pumpwatch.operators.places import NAME_KEY, StateLookup
from pumpwatch.operators.sampling import stratified_sample
from pumpwatch.operators.similarity import (
    find_similar_names,
    find_similar_names_by_tile,
)
from pumpwatch.runtime import materialize

ENTRY_KEY = ("nome_anp_normalizado", "uf_sigla")


def spelling_keys(bronze: DataFrame) -> DataFrame:
    """Return each distinct municipality spelling with its match key and row count."""
    spellings = (
        bronze.filter("municipio IS NOT NULL")
        .groupBy("municipio")
        .agg(*aliased_exprs(n_rows="count(*)"))
    )
    return spellings.selectExpr(
        "municipio", f"{match_key('municipio')} AS match_key", "n_rows"
    )


def state_spellings(bronze: DataFrame, states: StateLookup) -> DataFrame:
    """Return each distinct state spelling with its state code (null if unknown) and row count."""
    spellings = bronze.groupBy("estado").agg(*aliased_exprs(n_rows="count(*)"))
    return states.attach(spellings).select("estado", "uf_sigla", "n_rows")


def summarize_matches_by_method(resolved: DataFrame, method: str) -> DataFrame:
    """Return the name keys resolved by the given ``metodo_match``, with their codes, row counts and week ranges."""
    agg_exprs = aliased_exprs(
        n_rows="count(*)", first_week="min(data_inicial)", last_week="max(data_inicial)"
    )
    return (
        resolved.filter(f"metodo_match = {quote(method)}")
        .groupBy(*NAME_KEY, "codigo_ibge")
        .agg(*agg_exprs)
    )


def match_rate_by_state(
    resolved: DataFrame, max_percent: float = MAX_UNRESOLVED_PERCENT
) -> DataFrame:
    """Count rows by match method for each week and state, and flag groups with over ``max_percent`` unresolved."""
    agg_exprs = aliased_exprs(
        n_rows="count(*)",
        n_direct="count_if(metodo_match = 'direto')",
        n_exception="count_if(metodo_match = 'exception_dict')",
        n_unresolved="count_if(municipio_nao_resolvido)",
    )
    over_limit = exceeds_percent("n_unresolved", "n_rows", max_percent)
    state_counts = resolved.groupBy("data_inicial", "uf_sigla").agg(*agg_exprs)
    return state_counts.selectExpr(
        "*", "n_unresolved / n_rows AS unresolved_rate", f"{over_limit} AS over_limit"
    )


def match_audit_sample(
    resolved: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a random sample, stratified by state and match method, for manual review."""
    strata = ("uf_sigla", "metodo_match")
    review_columns = (
        "data_inicial",
        "produto",
        "nome_municipio_raw",
        "codigo_ibge",
        "nome_municipio_ibge",
        "_source_file",
    )
    sample = stratified_sample(
        resolved.select(*strata, *review_columns), strata, sample_size, seed
    )
    return sample.select(*strata, "stratum_rows", *review_columns)


def unresolved_names(resolved: DataFrame) -> DataFrame:
    """Return each unmatched state and name key with its row count, week range, most frequent spelling and cause."""
    agg_exprs = aliased_exprs(
        n_rows="sum(n)",
        first_week="min(first_week)",
        last_week="max(last_week)",
        usual_spelling="min(struct(-n, nome_municipio_raw)).nome_municipio_raw",
    )
    cause = """CASE WHEN uf_sigla IS NULL THEN 'no_state'
                    WHEN coalesce(nome_municipio_normalizado, '') = '' THEN 'no_name'
                    ELSE 'unknown_name' END"""
    return (
        resolved.filter("municipio_nao_resolvido")
        .groupBy(*NAME_KEY, "nome_municipio_raw")
        .agg(
            *aliased_exprs(
                n="count(*)",
                first_week="min(data_inicial)",
                last_week="max(data_inicial)",
            )
        )
        .groupBy(*NAME_KEY)
        .agg(*agg_exprs)
        .selectExpr("*", f"{cause} AS cause")
    )


def unknown_names(resolved: DataFrame, n_rows: str = "count(*)") -> DataFrame:
    """Materialize the unresolved names that a dictionary entry could fix, aggregated with the ``n_rows`` expression."""
    fixable = resolved.filter(
        "municipio_nao_resolvido AND uf_sigla IS NOT NULL AND nome_municipio_normalizado <> ''"
    )
    return materialize(fixable.groupBy(*NAME_KEY).agg(*aliased_exprs(n_rows=n_rows)))


def suggest_exceptions(
    unknown: DataFrame, dimension: DataFrame, max_distance: int = 2
) -> DataFrame:
    """For each ``unknown_names`` row, find the closest official names in its state within ``max_distance`` edits."""
    official_names = dimension.filter("codigo_ibge IS NOT NULL")
    similar_pairs = find_similar_names(
        _select_name_keys(unknown),
        _select_name_keys(official_names),
        ["uf_sigla"],
        max_distance,
    )
    best_matches = (
        lookup_join(
            similar_pairs, _build_code_sets(official_names), ["uf_sigla", "other"]
        )
        .withColumnsRenamed(
            {"name": "nome_municipio_normalizado", "distance": "edit_distance"}
        )
        .select(*NAME_KEY, "edit_distance", "least_code", "n_codes")
        .distinct()
        .groupBy(*NAME_KEY, "edit_distance")
        .agg(*aliased_exprs(codigo_ibge="min(least_code)", n_candidates="sum(n_codes)"))
        .groupBy(*NAME_KEY)
        .agg(
            *aliased_exprs(best="min(struct(edit_distance, codigo_ibge, n_candidates))")
        )
    )
    return unknown.join(best_matches, list(NAME_KEY), "left").selectExpr(
        *NAME_KEY,
        "n_rows",
        "best.codigo_ibge",
        "best.edit_distance",
        "coalesce(best.n_candidates, 0) AS n_candidates",
    )


def entries_from_suggestions(suggestions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build dictionary entries from the suggestions that have exactly one candidate."""
    official_names = dimension.groupBy("codigo_ibge").agg(
        *aliased_exprs(nome_ibge_correto="min(nome_municipio)")
    )
    unambiguous = lookup_join(
        suggestions.filter("n_candidates = 1"),
        Lookup.measure(official_names),
        ["codigo_ibge"],
    )
    return unambiguous.selectExpr(
        "nome_municipio_normalizado AS nome_anp_normalizado",
        "uf_sigla",
        "codigo_ibge",
        "nome_ibge_correto",
    )


def upsert_entries(exceptions: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into the dictionary, replacing all rows with the same name and state."""
    return entries.unionByName(
        lookup_join(exceptions, entries.select(*ENTRY_KEY), ENTRY_KEY, "left_anti")
    )


def name_variant_clusters(unknown: DataFrame, max_distance: int = 2) -> DataFrame:
    """Cluster each state's ``unknown_names`` by edit distance (single linkage), labelled by the most frequent name."""
    node_id = "concat_ws(':', length(uf_sigla), uf_sigla, {})".format
    similar_pairs = find_similar_names_by_tile(
        _select_name_keys(unknown),
        _select_name_keys(unknown),
        ["uf_sigla"],
        max_distance,
    )
    edges = similar_pairs.filter("name < other").select(
        *aliased_exprs(node=node_id("name"), other=node_id("other"))
    )
    components = connected_components(materialize(contract_to_stars(edges)))
    members = materialize(
        unknown.selectExpr("*", f"{node_id('nome_municipio_normalizado')} AS node")
        .join(components, "node", "left")
        .selectExpr(*NAME_KEY, "n_rows", "coalesce(component, node) AS cluster")
    )
    clusters = members.groupBy("uf_sigla", "cluster").agg(
        *aliased_exprs(
            cluster_name="min(struct(-n_rows, nome_municipio_normalizado)).nome_municipio_normalizado",
            cluster_size="count(*)",
            cluster_rows="sum(n_rows)",
        )
    )
    clustered = lookup_join(members, clusters, ["uf_sigla", "cluster"])
    return clustered.select(*NAME_KEY, "cluster_name", "cluster_size", "cluster_rows")


def audit_exceptions(exceptions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Report dictionary entries that conflict, cause join fan-out or can never apply, one row per entry and ``problem``."""
    entry_columns = (*ENTRY_KEY, "codigo_ibge")
    official_names = dimension.filter("codigo_ibge IS NOT NULL").withColumnRenamed(
        "nome_municipio_normalizado", "nome_anp_normalizado"
    )
    lookup_specs = (
        (
            exceptions,
            ENTRY_KEY,
            {
                "n_listed": "count(*)",
                "codes_differ": "min(codigo_ibge) < max(codigo_ibge)",
            },
        ),
        (official_names, ["codigo_ibge"], {"n_with_code": "count(*)"}),
        (official_names, ["codigo_ibge", "uf_sigla"], {"n_in_state": "count(*)"}),
        (official_names, ENTRY_KEY, {"n_with_name": "count(*)"}),
    )
    entries = exceptions.select(*entry_columns).distinct()
    for df, join_keys, agg_exprs in lookup_specs:
        entries = lookup_join(
            entries,
            Lookup.measure(df.groupBy(*join_keys).agg(*aliased_exprs(**agg_exprs))),
            join_keys,
            "left",
        )

    is_complete = all_not_null(*entry_columns)
    entry_rules = {
        "not_normalized": f"nome_anp_normalizado <> {match_key('nome_anp_normalizado')}",
        "repeated_key": "n_listed > 1",
        "conflict": "codes_differ",
        "unknown_code": "n_with_code IS NULL",
        "other_state": "n_with_code > 0 AND n_in_state IS NULL",
        "shadowed": "n_with_name > 0",
    }
    all_rules = {
        "incomplete": f"NOT ({is_complete})",
        **{name: f"{is_complete} AND {rule}" for name, rule in entry_rules.items()},
    }
    return tag_violations(entries, all_rules, "problem").select(
        *entry_columns, "problem"
    )


def _build_code_sets(official_names: DataFrame) -> DataFrame:
    """Group the codes of each official name (``other``) into disjoint sets, each summarized by ``least_code`` and size.

    Codes that share a name collapse into one row. The exception is a code with several names, which forms a
    singleton set so that it is counted only once.
    """
    code_key = ("uf_sigla", "codigo_ibge")
    names = official_names.selectExpr(
        *code_key, "nome_municipio_normalizado AS other"
    ).distinct()
    return (
        lookup_join(
            names, Lookup.measure(check_unique(names, *code_key)), code_key, "left"
        )
        .groupBy(
            "uf_sigla",
            "other",
            *aliased_exprs(own_set="IF(n_records > 1, codigo_ibge, NULL)"),
        )
        .agg(*aliased_exprs(least_code="min(codigo_ibge)", n_codes="count(*)"))
    )


def _select_name_keys(df: DataFrame) -> DataFrame:
    return df.selectExpr("uf_sigla", "nome_municipio_normalizado AS name")
