"""Match survey spellings to municipalities using weights learned from the curated exception dictionary.

This is probabilistic record linkage (Fellegi and Sunter, 1969). Each spelling-candidate pair is described by
features (the ``clue`` column) such as the substitutions 'sta.' -> 'santa' or 'y' -> 'i', each weighted by how
much more often it occurs in the dictionary's matches than in non-matches. Training only needs counts, so each
fold's weights come from the counts of the other folds, and no label is predicted by a model trained on it.
"""

from pyspark.sql import DataFrame

from pumpwatch.functions.sql import all_not_null, aliased_exprs
from pumpwatch.functions.text import match_key
from pumpwatch.operators.joins import Lookup, lookup_join
from pumpwatch.operators.places import municipality_dimension
from pumpwatch.operators.similarity import find_similar_names
from pumpwatch.runtime import materialize

_SPELLING_KEY = ("uf_sigla", "spelling")
_CANDIDATE_STRUCT = "struct(text, core, code)"
_NGRAM_LENGTH = 4


def match_names(
    unknown: DataFrame,
    exceptions: DataFrame,
    registry: DataFrame,
    n_folds: int = 5,
    min_confidence: float = 0.01,
) -> DataFrame:
    """Predict a municipality code for each valid dictionary entry (out of fold) and each ``unknown_names`` row.

    ``predicted_code`` and ``confidence`` are null when no candidate reaches ``min_confidence``.
    """
    registered_codes = Lookup.measure(
        municipality_dimension(registry).select("codigo_ibge", "uf_sigla").distinct()
    )
    unresolved = unknown.selectExpr(
        "'unresolved'", "uf_sigla", "nome_municipio_normalizado", "bigint(NULL)"
    )
    names_to_match = materialize(
        _build_labels(exceptions, registered_codes)
        .union(unresolved)
        .selectExpr("*", f"{match_key('name_key')} AS spelling")
    )
    official_names = _get_official_names(registry, registered_codes)
    spellings = names_to_match.groupBy(*_SPELLING_KEY).agg(
        *aliased_exprs(known_code="min(known_code)")
    )
    features = materialize(
        _generate_candidates(_with_core_words(spellings, official_names)).selectExpr(
            *_SPELLING_KEY,
            "name",
            "codigo_ibge",
            "codigo_ibge = known_code AS is_match",
            f"int(pmod(xxhash64(uf_sigla, spelling), {n_folds})) AS fold",
            f"explode({_pair_features()}) AS clue",
        )
    )
    best_matches = (
        lookup_join(
            features,
            _fit_out_of_fold_weights(features, n_folds),
            ["clue", "fold"],
            "left",
        )
        .groupBy(*_SPELLING_KEY, "name", "codigo_ibge")
        .agg(*aliased_exprs(odds="exp(round(coalesce(sum(weight), 0), 9))"))
        .groupBy(*_SPELLING_KEY)
        .agg(
            *aliased_exprs(
                predicted_code="min(struct(-odds, levenshtein(spelling, name), codigo_ibge)).codigo_ibge",
                confidence="max(odds) / (1 + sum(odds))",
            )
        )
        .filter(f"confidence >= {min_confidence}")
    )
    return lookup_join(names_to_match, best_matches, _SPELLING_KEY, "left").select(
        "origin", "uf_sigla", "name_key", "known_code", "predicted_code", "confidence"
    )


def _build_labels(exceptions: DataFrame, registered_codes: Lookup) -> DataFrame:
    """Build training labels from dictionary keys with exactly one code, provided it is registered in their state."""
    unambiguous_entries = (
        exceptions.filter(all_not_null("nome_anp_normalizado", "uf_sigla"))
        .groupBy("nome_anp_normalizado", "uf_sigla")
        .agg(*aliased_exprs(codigo_ibge="min(codigo_ibge)", highest="max(codigo_ibge)"))
        .filter("codigo_ibge = highest")
    )
    return lookup_join(
        unambiguous_entries, registered_codes, ["codigo_ibge", "uf_sigla"], "left_semi"
    ).selectExpr(
        "'dictionary' AS origin",
        "uf_sigla",
        "nome_anp_normalizado AS name_key",
        "codigo_ibge AS known_code",
    )


def _get_official_names(registry: DataFrame, registered_codes: Lookup) -> DataFrame:
    """Return the current and historical names of all currently registered municipalities.

    A name with several codes in a state maps to the one in the latest snapshot, with ties broken by lowest code.
    """
    return (
        lookup_join(
            registry.filter("nome_municipio IS NOT NULL"),
            registered_codes,
            ["codigo_ibge", "uf_sigla"],
            "left_semi",
        )
        .groupBy("uf_sigla", *aliased_exprs(name=match_key("nome_municipio")))
        .agg(
            *aliased_exprs(
                codigo_ibge="min(struct(-unix_date(snapshot_date), codigo_ibge)).codigo_ibge"
            )
        )
    )


def _with_core_words(spellings: DataFrame, official_names: DataFrame) -> DataFrame:
    """Union spellings and official names as ``text``, and add the most distinctive word of each as ``core``.

    Words rank higher when they are long and rare in official names.
    """
    names = spellings.selectExpr(
        "uf_sigla", "spelling AS text", "known_code AS code", "false AS official"
    ).union(official_names.selectExpr("uf_sigla", "name", "codigo_ibge", "true"))
    words = names.selectExpr("*", r"explode(split(text, r'[^\p{L}\p{N}]+')) AS word")
    word_counts = (
        words.filter("official")
        .groupBy("word")
        .agg(*aliased_exprs(uses="count(*)"))
        .filter("uses > 1")
    )
    return materialize(
        lookup_join(words, word_counts, ["word"], "left")
        .groupBy(*names.columns)
        .agg(
            *aliased_exprs(
                core="max(struct(length(word) - log2(coalesce(uses, 1)), word)).word"
            )
        )
    )


def _generate_candidates(names: DataFrame) -> DataFrame:
    """Pair each spelling with candidate official names from the same state."""
    pair_columns = (
        "uf_sigla",
        "text AS spelling",
        "core AS spelling_core",
        "code AS known_code",
        "candidate.text AS name",
        "candidate.core AS name_core",
        "candidate.code AS codigo_ibge",
    )
    return (
        _edit_distance_candidates(names)
        .selectExpr(*pair_columns)
        .union(_unique_ngram_candidates(names).selectExpr(*pair_columns))
        .distinct()
    )


def _edit_distance_candidates(names: DataFrame) -> DataFrame:
    """Find candidates by edit distance on the full name or core word, ignoring 'h' and doubled letters."""
    phonetic_key = r"regexp_replace(replace({}, 'h', ''), r'(\p{{L}})\1', '$1')".format
    variants = names.selectExpr(
        "*",
        f"posexplode(array({phonetic_key('text')}, {phonetic_key('core')})) AS (view, name)",
    )
    spellings = variants.filter("NOT official")
    official_names = variants.filter("official")
    blocking_keys = ["uf_sigla", "view"]
    candidates = official_names.selectExpr(
        *blocking_keys, "name AS other", f"{_CANDIDATE_STRUCT} AS candidate"
    )
    similar_pairs = lookup_join(
        find_similar_names(spellings, official_names, blocking_keys),
        candidates,
        [*blocking_keys, "other"],
    )
    return lookup_join(spellings, similar_pairs, [*blocking_keys, "name"])


def _unique_ngram_candidates(names: DataFrame) -> DataFrame:
    """Find candidates by shared n-grams unique to one official name in the state, regardless of edit distance."""
    start_positions = f"sequence(1, greatest(length(text) - {_NGRAM_LENGTH} + 1, 1))"
    ngrams = names.selectExpr("*", f"explode({start_positions}) AS start").selectExpr(
        "*", f"substr(text, start, {_NGRAM_LENGTH}) AS fragment"
    )
    unique_ngrams = (
        ngrams.filter("official")
        .groupBy("uf_sigla", "fragment")
        .agg(
            *aliased_exprs(
                candidate=f"IF(min(text) = max(text), min({_CANDIDATE_STRUCT}), NULL)"
            )
        )
        .filter("candidate IS NOT NULL")
    )
    return lookup_join(
        ngrams.filter("NOT official"), unique_ngrams, ["uf_sigla", "fragment"]
    )


def _pair_features() -> str:
    """Return SQL for a pair's feature array. The constant 'pair' feature is the intercept and carries the prior odds."""

    def token_diff(left: str, right: str) -> str:
        return f"array_join(array_except({left}, {right}), ' '), '>', array_join(array_except({right}, {left}), ' ')"

    non_core_words = "array_remove(split(replace({0}, {0}_core, ''), ' '), '')".format
    core_letters = "split({}_core, '')".format
    return f"""array(
        'pair',
        concat('edits:', least(levenshtein(spelling, name), 6)),
        concat('core edits:', least(levenshtein(spelling_core, name_core), 4)),
        concat('likeness:', int(4 * levenshtein(spelling, name) / greatest(length(spelling), length(name), 1))),
        concat('words:', {token_diff(non_core_words("spelling"), non_core_words("name"))}),
        concat('letters:', {token_diff(core_letters("spelling"), core_letters("name"))}))"""


def _fit_out_of_fold_weights(features: DataFrame, n_folds: int) -> DataFrame:
    """Compute the log-likelihood ratio per feature and fold from the labelled pairs in all other folds."""
    out_of_fold_counts = (
        features.filter("is_match IS NOT NULL")
        .groupBy("clue", "fold")
        .agg(
            *aliased_exprs(
                n_true="count_if(is_match)", n_false="count_if(NOT is_match)"
            )
        )
        .selectExpr(
            "* EXCEPT (fold)",
            f"explode(array_remove(sequence(0, {n_folds - 1}), fold)) AS fold",
        )
        .groupBy("clue", "fold")
        .agg(*aliased_exprs(n_true="sum(n_true)", n_false="sum(n_false)"))
    )
    prior = out_of_fold_counts.filter("clue = 'pair'").selectExpr(
        "fold", "(n_true + 1) / (n_true + n_false + 2) AS share"
    )
    # Smooth with one pseudo-observation at the prior match rate to keep the weights of rare features finite.
    log_odds = "ln((n_true + share) / (n_false + 1 - share))"
    return lookup_join(out_of_fold_counts, prior, ["fold"]).selectExpr(
        "clue",
        "fold",
        f"{log_odds} - IF(clue = 'pair', 0, ln(share / (1 - share))) AS weight",
    )
