"""Test data builders for small corpora. All texts, languages and vectors are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm.documents import key_columns
from tests.building import make_df

SYLLABLES = {
    "aa": "th er on an re ing ed wh ly ou".split(),
    "bb": "é è eau que ment oi le on ier ç".split(),
    "cc": "sch ung ein ü keit ge er ß ver ach".split(),
    "dd": "ción ñ os ado que ll es rr ó ar".split(),
    "ee": "ка ло ни ст ов ре ть ж ы пр".split(),
    "ff": "kk ää nen ssa ll ta yö is uu on".split(),
    "gg": "の は 日 本 です た に 語 を し".split(),
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """doc variant data result result_ node row rank score label count length start first line lines words size
    number kept removed_spans removed_lines n_lines n_rows vector cell value language lang_pred fold draw""".split()


def prose(dice: Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    weights = range(len(SYLLABLES[language]), 0, -1)
    return " ".join(
        "".join(dice.choices(syllables, weights, k=dice.randint(1, 4)))
        for _ in range(n_words)
    )


def junk(dice: Random, n_words: int) -> str:
    words = prose(dice, n_words).split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word + dice.choice("#$%") * 3 for word in words),
    ]
    return dice.choice(variants)


def apply_random_edits(dice: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[dice.randrange(len(words))] += str(dice.randrange(10**6))
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text) rows, with extra columns to expose name collisions."""
    return add_conflicting_columns(
        make_df(spark, "doc_id LONG, text STRING", list(rows))
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return add_conflicting_columns(
        make_df(spark, "vec_id LONG, embedding ARRAY<FLOAT>", list(rows))
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def sort_distinct_documents(df: DataFrame) -> list[tuple]:
    """Return the distinct (id, text) pairs in ascending document key order."""
    sorted_df = (
        df.select("doc_id", "text", *key_columns()).distinct().orderBy("doc", "variant")
    )
    return [(row.doc_id, row.text) for row in sorted_df.collect()]


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node."""
    components = [frozenset([node]) for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
