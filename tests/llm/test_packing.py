import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quizcrate.llm.bins import best_fit_decreasing
from quizcrate.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from quizcrate.llm.patterns import (
    enumerate_packing_patterns,
    fit_repeats,
    plan_sequences,
)
from quizcrate.llm.tokens import Vocabulary
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents, generate_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    " ",
    "　",
    "a",
    "The",
    "'s",
    "é",
    "я",
    "漢",
    "1",
    ".",
    "🙂",
]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
    "".join
)
HISTOGRAMS = st.dictionaries(st.integers(1, 24), st.integers(1, 500))


def encode(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    [(_, ids, offsets)] = vocabulary.encode(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    return [row.tolist() for row in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, tokens_of, texts):
    assert encode(vocabulary, texts) == list(map(tokens_of, texts))


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    vocabulary = Vocabulary.load("word_bpe_49k.json", 49407)
    text = "Two  Words,\nand MORE"
    expected = (
        Tokenizer.from_str(vocabulary.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert encode(vocabulary, [text, ""]) == [[*expected, 49407], [49407]]


@settings(deadline=None)
@given(HISTOGRAMS)
def test_fit_repeats_satisfies_kkt_conditions(histogram):
    piece_counts = np.array([histogram.get(length, 0) for length in range(25)], float)
    patterns = enumerate_packing_patterns(np.flatnonzero(piece_counts), 24)
    repeats = fit_repeats(patterns, piece_counts, least_gain=1e-6)
    packing_matrix = (patterns[:, :, None] == np.arange(1, 25)).sum(axis=1)
    neg_gradient = packing_matrix @ (piece_counts[1:] - repeats @ packing_matrix)
    assert (
        (repeats >= 0).all()
        and (neg_gradient < 1e-4).all()
        and (abs(neg_gradient[repeats > 0]) < 1e-4).all()
    )


@settings(deadline=None)
@given(HISTOGRAMS)
def test_plan_packs_each_piece_exactly_once(histogram):
    packed_counts = Counter()
    for group in plan_sequences(histogram, 24):
        assert (
            sum(length * copies for length, copies in group.contents)
            == 24 - group.room
            <= 24
        )
        for length, copies in group.contents:
            packed_counts[length] += copies * group.count
    assert packed_counts == histogram


def test_pattern_packing_can_use_fewer_sequences_than_best_fit():
    histogram = {4: 600, 3: 1200}
    assert sum(group.count for group in plan_sequences(histogram, 10)) == 600
    assert sum(group.count for group in best_fit_decreasing(histogram, 10)) == 700


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, tokens_of):
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (100 + seed, generate_text(rng.randint(1, 60), seed)) for seed in range(200)
    ]
    pieces = split_into_pieces(create_documents(spark, rows), vocabulary, 64)
    assignments = assign_pieces_to_sequences(pieces, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces, assignments).collect()
    }

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in assignments.orderBy("offset").collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and zlib.crc32(ids) == row.ids_crc32
        )
        sequence_lengths[row.sequence_id] += row.length
        actual[row.doc_id, row.piece, row.start, *ids.tolist()] += 1
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = tokens_of(text)
        for piece, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected[doc_id, piece, max(end - 64, 0), *ids[max(end - 64, 0) : end]] += 1
    assert actual == expected
    assert (
        max(sequence_lengths.values()) == 64
        and len(sequences) <= sum(sequence_lengths.values()) / 64 + 6
    )
    assert Counter(
        assign_pieces_to_sequences(pieces.repartition(5), 64).collect()
    ) == Counter(assignments.collect())


def test_handles_empty_input_and_rejects_oversized_pieces(
    no_documents, odd_documents, vocabulary
):
    assert (
        assign_pieces_to_sequences(
            split_into_pieces(no_documents, vocabulary, 64), 64
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="exceeds"):
        assign_pieces_to_sequences(split_into_pieces(odd_documents, vocabulary, 64), 32)
