"""Build word shingle sets as sorted 64-bit hashes and compute their exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quizcrate.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
    split_words,
)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each ASCII-lowercased text's distinct shingle hashes. Fewer than ``shingle_words`` words form one shingle."""
    words, offsets = split_words(pc.ascii_lower(texts))
    words = words.cast(pa.binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[words.indices.to_numpy()]
    ngram_hashes = [word_hashes]
    for length in range(1, shingle_words):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[length:])
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        length = max(min(shingle_words, stop - start), 1)
        shingles = np.sort(ngram_hashes[length - 1][start : stop - length + 1])
        duplicates = np.flatnonzero(shingles[1:] == shingles[:-1])
        shingle_sets.append(
            np.delete(shingles, duplicates) if duplicates.size else shingles
        )
    return shingle_sets


def assign_hash_groups(shingles: np.ndarray, n_groups: int | np.ndarray) -> np.ndarray:
    """Bucket shingles by hash range. Group ids are non-decreasing for a sorted set."""
    return ((shingles >> 32) * n_groups >> 32).astype(np.int64)


class IntersectionCounter:
    """Compute exact intersection sizes between shingle sets.

    Each set is stored as its symmetric difference from the shingles found in a majority of the sets. The cost of
    comparing near-duplicates therefore scales with the number of edits rather than with set size.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray) -> None:
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        _, codes, frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_majority = 2 * frequencies > len(sizes)
        majority_codes = np.flatnonzero(is_majority)
        in_majority = is_majority[codes]
        is_missing = np.ones((len(sizes), len(majority_codes)), bool)
        is_missing[
            set_ids[in_majority], lengths_to_offsets(is_majority)[codes[in_majority]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate([set_ids[~in_majority], missing_rows])
        self._edits = np.concatenate(
            [codes[~in_majority], majority_codes[missing_cols]]
        )[np.argsort(set_ids, kind="stable")]
        self._n_edits = np.bincount(set_ids, minlength=len(sizes))
        self._offsets = lengths_to_offsets(self._n_edits)
        self._sizes = sizes
        self._marked = np.zeros(len(frequencies), bool)

    def between(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        edits = self._edits[self._offsets[set_id] : self._offsets[set_id + 1]]
        lengths = self._n_edits[other_ids]
        self._marked[edits] = True
        n_shared_edits = row_sums(
            self._marked[self._edits[concat_ranges(self._offsets[other_ids], lengths)]],
            lengths_to_offsets(lengths),
        )
        self._marked[edits] = False
        return (
            self._sizes[set_id]
            + self._sizes[other_ids]
            - (len(edits) + lengths - 2 * n_shared_edits)
        ) // 2
