"""Encode full texts as token ids using a ``tokenizers`` file."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from quizcrate.llm.arrays import (
    lengths_to_offsets,
    pack_bytes,
    mix64,
    slice_texts,
    unpack_bytes,
)
from quizcrate.llm.frames import sanitize_text
from quizcrate.runtime import ship_package

_SLICE_BYTES = 4 << 20
_CACHE_SLOTS = 1 << 20
_KEY_BYTES = 16
_CACHED_IDS = 8
_WORDS_PER_CALL = 32
# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_NON_WHITESPACE = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized to the executors with the job, and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(
        cls, name: str, end_id: int, folder: str | os.PathLike | None = None
    ) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype, uint16 or uint32, that fits every token id."""
        return np.dtype(
            "<u2"
            if max(_get_encoder(self.definition).last_id, self.end_id) < 1 << 16
            else "<u4"
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, flattened token ids and offsets for size-limited slices of ``select_texts_to_encode``.

        The only special token added is ``end_id``, so an empty text encodes to that token alone.
        """
        encoder = _get_encoder(self.definition)
        for batch in batches:
            for span in slice_texts(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][span])
                yield batch["doc_id"][span], np.insert(
                    ids, offsets[1:], self.end_id
                ), offsets + np.arange(len(offsets))
        pa.default_memory_pool().release_unused()


def select_texts_to_encode(documents: DataFrame) -> DataFrame:
    ship_package(documents.sparkSession)
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


class _WordCache:
    """A token id cache for short words that evicts on collision. Its size is fixed as workers reuse it across jobs."""

    def __init__(self, n_slots: int) -> None:
        self._keys = np.zeros((n_slots, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros((n_slots, _CACHED_IDS), "<u4")
        self._counts = np.zeros(n_slots, np.uint8)

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache key (its zero-padded bytes followed by its length) and slot."""
        data, offsets = unpack_bytes(words)
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES
        )[offsets[:-1]]
        keys *= np.arange(_KEY_BYTES) < lengths[:, None]
        keys[:, -1] = lengths
        keys = keys.view(np.uint64)
        return keys, (mix64(mix64(keys[:, 0]) + keys[:, 1]) % len(self._keys)).astype(
            np.intp
        )

    def get(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of cache hits and their packed token ids. Words must be non-empty."""
        keys, slots = self._locate(words)
        is_cached = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        ids = self._ids.take(slots[is_cached], axis=0)
        counts = self._counts[slots[is_cached]]
        return is_cached, pack_bytes(
            ids[np.arange(_CACHED_IDS) < counts[:, None]], lengths_to_offsets(counts)
        )

    def put(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        (keys, slots), counts = self._locate(words), np.diff(offsets)
        cacheable = np.flatnonzero(
            (pc.binary_length(words).to_numpy() < _KEY_BYTES) & (counts <= _CACHED_IDS)
        )
        slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_store = cacheable[first_indices]
        self._keys[slots], self._counts[slots] = keys[to_store], counts[to_store]
        self._ids[slots] = ids.take(
            offsets[to_store, None] + np.arange(_CACHED_IDS), mode="clip"
        )


class _Encoder:
    """A tokenizer wrapper that caches token ids per word, making encoding several times faster.

    Byte-level BPE always starts a token at a space followed by a non-whitespace character, so texts can be split
    there and each word encoded independently. Other tokenizer types fall back to encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_on_word_boundaries(json.loads(definition))
        self._cache = _WordCache(_CACHE_SLOTS)
        vocab = self._tokenizer.get_vocab()
        self.last_id = max(vocab.values())
        self._token_bytes = np.zeros(self.last_id + 1, np.int32)
        self._token_bytes[list(vocab.values())] = [len(token) for token in vocab]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._encode_whole(texts.to_pylist())
        data, offsets = unpack_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & _IS_NON_WHITESPACE[
            data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_bytes(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).cast(pa.large_binary())
        id_bytes, word_offsets = unpack_bytes(encoded.take(words.indices))
        return (
            id_bytes.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(rows), "<u4"), lengths_to_offsets(
            [len(row) for row in rows]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids. Cache misses are concatenated, tokenized, then split by byte length."""
        is_cached, cached_ids = self._cache.get(words)
        uncached_words = words.filter(~is_cached)
        data, offsets = unpack_bytes(uncached_words)
        starts = offsets[:-1]
        concatenated = data.tobytes()
        can_concat = (
            (data[starts] == ord(" "))
            & _IS_NON_WHITESPACE[data.take(starts + 1, mode="clip")]
            & (np.diff(offsets) > 1)
        )
        can_concat[::_WORDS_PER_CALL] = False
        bounds = pairwise([*starts[~can_concat].tolist(), len(concatenated)])
        ids, _ = self._encode_whole(
            [concatenated[start:stop].decode() for start, stop in bounds]
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        self._cache.put(uncached_words, ids, id_offsets)
        indices = (
            np.where(
                is_cached, np.cumsum(is_cached), len(cached_ids) + np.cumsum(~is_cached)
            )
            - 1
        )
        return pa.concat_arrays([cached_ids, pack_bytes(ids, id_offsets)]).take(indices)


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _splits_on_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    is_plain_token = (
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition.get("normalizer"))
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(is_plain_token)
    )
