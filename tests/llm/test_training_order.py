import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quizcrate.llm import frames
from quizcrate.llm.permutation import permute
from quizcrate.llm.training_order import (
    read_layout,
    read_sequences,
    shard_path,
    write_training_order,
)
from tests.helpers import read_files
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents, generate_text

ROWS = [(i + i // 7, generate_text(i * 3, i)) for i in range(40)]
LAYOUT_OPTIONS = {"key": "test", "sequence_length": 50, "slots_per_shard": 40}


def read_unshuffled_tokens(output_dir) -> list[int]:
    """Return the tokens in their original order, including padding."""
    layout = read_layout(output_dir)
    sequences = np.stack(list(read_sequences(output_dir)))
    return (
        sequences[permute(np.arange(layout.n_slots), layout.n_slots, layout.key)]
        .ravel()
        .tolist()
    )


@settings(deadline=None)
@given(st.integers(0, 600), st.text(max_size=3))
def test_permutation_is_valid_for_any_size_and_key(n, key):
    assert sorted(permute(np.arange(n), n, key)) == list(range(n))


def test_permutation_is_pseudorandom_and_key_dependent():
    indexes = np.arange(5_000)
    assert (
        abs(
            np.corrcoef(
                [indexes, permute(indexes, 5_000, "a"), permute(indexes, 5_000, "b")]
            )
            - np.eye(3)
        ).max()
        < 0.06
    )
    assert 2**39 < permute(indexes, 10**12, "a").max() < 10**12


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards")
    return output_dir, sorted(
        write_training_order(
            create_documents(spark, ROWS),
            vocabulary,
            output_dir,
            waves=2,
            **LAYOUT_OPTIONS,
        ).collect()
    )


def test_shards_contain_every_token_exactly_once(written, tokens_of):
    output_dir, index = written
    tokens = [token for _, text in ROWS for token in tokens_of(text)]
    assert read_unshuffled_tokens(output_dir) == tokens + [2] * (-len(tokens) % 50)
    assert [row.slot for row in index] == list(range(-(-len(tokens) // 50))) and index[
        -1
    ].shard > 1
    assert sum(row.n_tokens for row in index) == len(tokens)
    for row in index:
        assert (
            zlib.crc32(
                (output_dir / shard_path(row.shard)).read_bytes()[row.byte_offset :][
                    :100
                ]
            )
            == row.ids_crc32
        )


def test_reading_resumes_at_any_slot(written):
    output_dir, index = written
    for slot in (0, 1, 39, 40, 41, len(index) - 1, len(index), len(index) + 3):
        assert list(map(zlib.crc32, read_sequences(output_dir, slot))) == [
            row.ids_crc32 for row in index[slot:]
        ]


def test_output_is_independent_of_partitioning_waves_and_join_strategy(
    spark, vocabulary, written, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    write_training_order(
        create_documents(spark, ROWS[::-1]).repartition(4),
        vocabulary,
        tmp_path,
        waves=1,
        **LAYOUT_OPTIONS,
    )
    assert read_files(tmp_path / "shards") == read_files(written[0] / "shards")


def test_refuses_to_overwrite_existing_output(no_documents, vocabulary, written):
    with pytest.raises(FileExistsError):
        write_training_order(no_documents, vocabulary, written[0], **LAYOUT_OPTIONS)


def test_handles_edge_cases_and_empty_input(
    odd_documents, no_documents, vocabulary, tokens_of, tmp_path
):
    write_training_order(odd_documents, vocabulary, tmp_path / "odd", "test")
    stream = np.array(
        read_unshuffled_tokens(tmp_path / "odd")[
            : read_layout(tmp_path / "odd").n_tokens
        ]
    )
    actual = Counter(
        tuple(part.tolist())
        for part in np.split(stream, np.flatnonzero(stream == 2)[:-1] + 1)
    )
    assert actual == Counter(tuple(tokens_of(text)) for _, text, *_ in EDGE_CASE_ROWS)
    assert (
        write_training_order(
            no_documents, vocabulary, tmp_path / "none", "test"
        ).collect()
        == []
    )
    assert list(read_sequences(tmp_path / "none")) == []
