"""Matching of free-text state and municipality names to official codes."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.functions.text import match_key
from pumpwatch.operators.joins import Lookup, lookup_join
from pumpwatch.runtime import run_concurrently

NAME_KEY = ("uf_sigla", "nome_municipio_normalizado")

# Columns added by municipality matching.
_MATCH_COLUMNS = {
    "regiao_ibge": "_region",
    "codigo_ibge": "coalesce(_code, _curated_code)",
    "nome_municipio_ibge": "coalesce(_name, _curated_name)",
    "metodo_match": "IF(_code IS NOT NULL, 'direto', IF(_curated_code IS NOT NULL, 'exception_dict', 'nao_resolvido'))",
    "municipio_nao_resolvido": "_code IS NULL AND _curated_code IS NULL",
}


def municipality_dimension(registry_df: DataFrame) -> DataFrame:
    """Return the latest registry snapshot with normalized names. Duplicates and nulls are kept for quality checks."""
    latest_snapshot_date = registry_df.agg(F.max("snapshot_date")).scalar()
    return registry_df.filter(
        F.col("snapshot_date") == latest_snapshot_date
    ).selectExpr(
        "codigo_ibge",
        "nome_municipio",
        f"{match_key('nome_municipio')} AS nome_municipio_normalizado",
        "uf_sigla",
        "uf_nome",
        "regiao",
    )


def filter_resolved(resolved_df: DataFrame) -> DataFrame:
    """Keep the rows that matched a municipality code. Only these feed the marts."""
    return resolved_df.filter("codigo_ibge IS NOT NULL")


def restore_unmatched_input(marked_df: DataFrame) -> DataFrame:
    """Reconstruct the input of ``MunicipalityResolver.resolve_marked`` from its output."""
    return marked_df.filter("first_match").drop("first_match", *_MATCH_COLUMNS)


class StateLookup:
    """Maps state names to codes. The lookup's size is measured once, so it can be reused across batches."""

    def __init__(self, state_map: DataFrame):
        self._codes = Lookup.measure(
            state_map.selectExpr(f"{match_key('uf_nome')} AS _state_key", "uf_sigla")
        )

    def attach(self, df: DataFrame, state_col: str = "estado") -> DataFrame:
        """Add ``uf_sigla`` for the state name in ``state_col``, or null if the state is unknown."""
        keyed_df = df.selectExpr("*", f"{match_key(state_col)} AS _state_key")
        return lookup_join(keyed_df, self._codes, ["_state_key"], "left").drop(
            "_state_key"
        )


class MunicipalityResolver:
    """Resolves names using the dimension and the exception dictionary, measured once and reused across batches."""

    def __init__(self, dimension_df: DataFrame, exceptions_df: DataFrame):
        official_df = dimension_df.filter(all_not_null(*NAME_KEY)).selectExpr(
            *NAME_KEY,
            "codigo_ibge AS _code",
            "nome_municipio AS _name",
            "regiao AS _region",
            f"{_is_duplicate_sql('nome_municipio_normalizado', 'nome_municipio, regiao')} AS _repeat",
        )
        curated_df = exceptions_df.filter(
            all_not_null("uf_sigla", "nome_anp_normalizado")
        ).selectExpr(
            "uf_sigla",
            "nome_anp_normalizado AS _unmatched_name",
            "codigo_ibge AS _curated_code",
            "nome_ibge_correto AS _curated_name",
            f"{_is_duplicate_sql('nome_anp_normalizado', 'nome_ibge_correto')} AS _curated_repeat",
        )
        measure_jobs = (partial(Lookup.measure, df) for df in (official_df, curated_df))
        self._official, self._curated = run_concurrently(
            dimension_df.sparkSession, *measure_jobs
        )

    def resolve(
        self, df: DataFrame, count_keys: Callable[[], DataFrame] | None = None
    ) -> DataFrame:
        """Match rows to a municipality by state code and normalized name, and record the match method.

        The dimension is tried first, falling back to the exception dictionary when it gives no code. No rows are
        dropped, and duplicate lookup keys fan out to multiple rows. ``count_keys`` is passed to ``lookup_join``.
        """
        return self.resolve_marked(df, count_keys).drop("first_match")

    def resolve_marked(
        self, df: DataFrame, count_keys: Callable[[], DataFrame] | None = None
    ) -> DataFrame:
        """Like ``resolve``, but add a ``first_match`` flag that is true exactly once per input row."""
        if self._official.fits_broadcast and self._curated.fits_broadcast:
            matched_df = self._cascade(df)
        else:
            matched_df = lookup_join(df, self._index, NAME_KEY, "left", count_keys)
        first_match_sql = "_repeat IS NOT TRUE AND _curated_repeat IS NOT TRUE"
        return matched_df.select(
            *df.columns, *aliased_exprs(**_MATCH_COLUMNS, first_match=first_match_sql)
        )

    def _cascade(self, df: DataFrame) -> DataFrame:
        direct_match_df = lookup_join(df, self._official, NAME_KEY, "left").selectExpr(
            "*",
            "IF(_code IS NULL, nome_municipio_normalizado, NULL) AS _unmatched_name",
        )
        return lookup_join(
            direct_match_df, self._curated, ["uf_sigla", "_unmatched_name"], "left"
        ).drop("_unmatched_name")

    @cached_property
    def _index(self) -> Lookup:
        """Precomputed ``_cascade`` results for every lookup key, so large lookups shuffle the prices only once."""
        curated_keys_df = self._curated.rows.select("uf_sigla", "_unmatched_name")
        keys_df = (
            self._official.rows.select(*NAME_KEY).union(curated_keys_df).distinct()
        )
        return Lookup.measure(self._cascade(keys_df))


def _is_duplicate_sql(name_col: str, tiebreakers: str) -> str:
    """Build a SQL predicate that flags all but the first lookup row with the same name and state."""
    return f"row_number() OVER (PARTITION BY uf_sigla, {name_col} ORDER BY codigo_ibge, {tiebreakers}) > 1"
