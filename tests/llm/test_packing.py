from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pumpwatch.llm.packing import assemble_sequences, pack_pieces, plan_slots
from pumpwatch.llm.queries import BYTE_LEVEL_TOKENIZER
from pumpwatch.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpus import make_documents_df, prose, add_conflicting_columns


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Apply the packing rules one piece at a time and return the sorted token counts of the sequences."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


@given(st.lists(st.one_of(st.integers(1, 30), st.integers(1, 12)), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    loads, placed_counts = Counter(), Counter()
    for slots in plan_slots(Counter(lengths), 30):
        assert slots.first_rank == placed_counts[slots.length]
        placed_counts[slots.length] += slots.n_pieces
        for sequence, position in (
            divmod(i, slots.per_sequence) for i in range(slots.n_pieces)
        ):
            assert (
                loads[slots.first_sequence + sequence]
                == slots.first_offset + position * slots.length
            )
            loads[slots.first_sequence + sequence] += slots.length
    assert placed_counts == Counter(lengths)
    assert sorted(loads.values()) == pack_sequentially(lengths, 30)


def test_piece_token_ids_match_reference_tokenizer(spark):
    rng = Random(1)
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    fragments = [
        *"ab ,.!?'\n\t\r\0 é1日😀\xa0\x85\x1c 　—©",
        "  ",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        None,
        "",
        " a" * 15,
        " a" * 16,
        " a" * 31,
        prose(rng, 5000, "cc"),
        "x" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -16))):
            start = max(end - 16, 0)
            expected.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    pieces_df = tokenize_into_pieces(make_documents_df(spark, rows), path, capacity=16)
    assert Counter(map(tuple, pieces_df.collect())) == Counter(expected)


def test_packs_all_rows_contiguously_when_most_are_duplicates(spark):
    pieces_df = spark.range(3000).selectExpr(
        "IF(id < 2000, NULL, id) AS doc_id", "IF(id < 2000, 7, id % 50 + 1) AS n"
    )
    pieces_df = (
        add_conflicting_columns(pieces_df)
        .withColumnsRenamed({"length": "offset"})
        .withColumnRenamed("n", "length")
    )
    packed_df = pack_pieces(pieces_df, capacity=50)
    sequences = defaultdict(list)
    for row in packed_df.collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    loads = []
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1]))
        loads.append(sum(lengths))
    assert sorted(loads) == pack_sequentially(
        [row.length for row in pieces_df.collect()], 50
    )
    assert Counter(packed_df.drop("sequence_id", "offset").collect()) == Counter(
        pieces_df.drop("offset").collect()
    )


def test_sequences_decode_to_original_documents(spark):
    rng = Random(2)
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    texts = {n: prose(rng, rng.randrange(20)) for n in range(50)}
    sequences_df = assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(make_documents_df(spark, texts.items()), path, 128),
            128,
        )
    )
    decode = Tokenizer.from_file(path).decode
    pieces_per_sequence = (
        zip(row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]))
        for row in sequences_df.collect()
    )
    assert {
        doc_id: decode(ids[:-1].tolist())
        for pieces in pieces_per_sequence
        for doc_id, ids in pieces
    } == texts


def test_accepts_empty_input_and_rejects_invalid_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents_df(spark, []),
                resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack_pieces(spark.range(1, 6).toDF("length"), capacity=4)
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            make_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
