from collections import Counter, defaultdict
from functools import cache
from random import Random

from sentencepiece import SentencePieceProcessor

from pumpwatch.llm.queries import SENTENCEPIECE_MODEL
from pumpwatch.llm.segmentation import decode, encode_n_best
from pumpwatch.llm.tokens import resolve_tokenizer_path
from tests.building import make_df
from tests.llm.corpus import SYLLABLES, make_documents_df, prose

N_BEST = 5


@cache
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


@cache
def piece_scores() -> dict[str, float]:
    special_token_checks = (model().is_byte, model().is_control, model().is_unknown)
    normal_ids = (
        i
        for i in range(model().vocab_size())
        if not any(check(i) for check in special_token_checks)
    )
    return {model().id_to_piece(i): model().get_score(i) for i in normal_ids}


@cache
def unknown_score() -> float:
    return min(piece_scores().values()) - 10


def compute_n_best_scores(text: str) -> list[float]:
    """Return the top N_BEST segmentation scores, using dynamic programming over all prefixes of the text."""
    text, prefix_scores = model().normalize(text), [[0.0]]
    for end in range(1, len(text) + 1):
        last_piece_scores = {
            start: piece_scores().get(text[start:end])
            for start in range(max(end - 20, 0), end)
        }
        last_piece_scores[end - 1] = piece_scores().get(text[end - 1], unknown_score())
        totals = [
            prefix_score + score
            for start, score in last_piece_scores.items()
            if score is not None
            for prefix_score in prefix_scores[start]
        ]
        prefix_scores.append(sorted(totals, reverse=True)[:N_BEST])
    return prefix_scores[-1]


def score_segmentation(ids: list[int]) -> float:
    fallback_bytes = bytes(
        int(model().id_to_piece(i)[1:-1], 16) for i in ids if model().is_byte(i)
    )
    return (
        sum(model().get_score(i) for i in ids)
        + len(fallback_bytes.decode()) * unknown_score()
    )


def test_n_best_paths_match_full_lattice_search(spark):
    rng = Random(1)
    texts = [
        prose(rng, rng.randrange(1, 30), language)
        for language in SYLLABLES
        for _ in range(15)
    ]
    texts += [
        "",
        "a",
        " ",
        "two  spaces\n\ttab ",
        "<s>𠀀\0",
        "a" * 300,
        "the " * 40,
        "x " + "ing" * 30 + " y",
    ]
    paths_by_doc = defaultdict(list)
    encoded_df = encode_n_best(
        make_documents_df(spark, enumerate(texts)),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
        N_BEST,
    )
    for row in encoded_df.orderBy("rank").collect():
        paths_by_doc[row.doc_id].append(row)
    for doc_id, text in enumerate(texts):
        paths = paths_by_doc[doc_id]
        assert (
            [path.score for path in paths]
            == [score_segmentation(path.ids) for path in paths]
            == compute_n_best_scores(text)
        )
        assert [path.rank for path in paths] == list(
            range(1, len({tuple(path.ids) for path in paths}) + 1)
        )
        assert all(model().decode(path.ids) == text for path in paths)


def test_encode_decode_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    texts = [
        None,
        "",
        "  lead",
        "the sign ▁ itself",
        "\r\n😀\x7f",
        prose(Random(2), 120_000, "dd"),
        "ab" * 20_000,
    ]
    rows = [*enumerate(texts), (2, "  lead"), (None, "no id")]
    decoded = decode(
        encode_n_best(make_documents_df(spark, rows), path, n_best=1), path
    ).collect()
    assert Counter((row.doc_id, row.text) for row in decoded) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert all(row.round_trip for row in decoded)


def test_special_and_invalid_ids_decode_without_error(spark):
    a_id = model().piece_to_id("▁a")
    partial_utf8_id = model().piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [model().bos_id(), a_id, model().eos_id()],
        [a_id, None, -1, 10**6],
        [a_id, partial_utf8_id],
    ]
    decoded_df = decode(
        make_df(spark, "ids ARRAY<INT>", [(ids,) for ids in id_lists]),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
    )
    assert [row.text for row in decoded_df.collect()] == [
        None,
        "",
        "a",
        "a ⁇  ⁇  ⁇ ",
        "a�",
    ]


def test_empty_input_and_null_text(spark):
    path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    assert encode_n_best(make_documents_df(spark, []), path).collect() == []
    assert encode_n_best(make_documents_df(spark, [(1, None)]), path).collect() == [
        (1, 1, 0, [], True)
    ]
