"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A text is assigned the language whose tree encodes it in the fewest bits.
Escapes follow method C, with exclusion (Moffat, "Implementing the PPM data compression scheme", 1990). The counts
are frozen after training, so a text's code length does not depend on what was scored before it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from quizcrate.llm.arrays import slice_texts, unpack_bytes
from quizcrate.llm.frames import annotate_texts, deterministic_uniform, sanitize_text
from quizcrate.operators.groups import with_running_totals
from quizcrate.runtime import create_literal_table, ship_package

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
MAX_ORDER = 6


def _suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Return each n-gram's last ``length`` bytes. N-grams are packed integers whose leading 1 bit marks the length."""
    marker = 1 << 8 * length
    return ngrams & (marker - 1) | marker


def _search_sorted_keys(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` found in the sorted ``keys``, and the positions of those matches."""
    positions = np.searchsorted(keys, queries)
    found = positions < len(keys)
    found[found] = keys[positions[found]] == queries[found]
    return found, positions[found]


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` predecessors, and text offsets. Texts are left-padded with spaces."""
    data, offsets = unpack_bytes(texts)
    starts, lengths = offsets[:-1], np.diff(offsets)
    ngrams = np.ones(len(data), np.int64)
    for lag in range(order, -1, -1):
        shifted = np.roll(data, lag)
        for position in range(lag):
            shifted[starts[lengths > position] + position] = ord(" ")
        ngrams <<= 8
        ngrams |= shifted
    return ngrams, offsets


@dataclass(frozen=True)
class _ContextLevel:
    """Symbol and escape code lengths, in bits, for all contexts of one length."""

    grams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from sorted n-grams that include all their suffixes.

    An escape excludes exactly the bytes seen in the escaped context. Their effect on the next shorter context can
    therefore be precomputed, and is included in the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            at_level = ngrams >> 8 * (length + 1) == 1
            level_ngrams = ngrams[at_level]
            level_counts = counts[at_level]
            contexts, context_ids, n_symbols = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, level_counts) + n_symbols
            if self.levels:
                parent = self.levels[-1]
                probs = np.exp2(
                    -parent.symbol_bits[
                        np.searchsorted(parent.grams, _suffix(level_ngrams, length))
                    ]
                )
                remaining_mass = 1 - np.bincount(context_ids, probs)
            else:
                remaining_mass = np.maximum(256 - n_symbols, 1) / 256
            symbol_bits = np.log2(totals[context_ids] / level_counts)
            escape_bits = np.log2(totals / n_symbols * remaining_mass)
            self.levels.append(
                _ContextLevel(level_ngrams, symbol_bits, contexts, escape_bits)
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _suffix(ngrams[pending], length + 1)
            found, positions = _search_sorted_keys(level.grams, suffixes)
            bits[pending[found]] += level.symbol_bits[positions]
            pending = pending[~found]
            escaped, positions = _search_sorted_keys(
                level.contexts, suffixes[~found] >> 8
            )
            bits[pending[escaped]] += level.escape_bits[positions]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, with a column per language. Distinct n-grams are looked up once."""
        ngrams, offsets = extract_byte_ngrams(texts, self.order)
        encoded = pc.dictionary_encode(ngrams)
        distinct = encoded.dictionary.to_numpy()
        indexes = encoded.indices.to_numpy().astype(np.intp)
        sort_order = np.argsort(distinct)
        non_empty = np.diff(offsets) > 0
        lengths = np.zeros((len(texts), len(self.trees)))
        bits = np.empty(len(distinct))
        for column, tree in enumerate(self.trees.values()):
            bits[sort_order] = tree.bits(distinct[sort_order])
            lengths[non_empty, column] = np.add.reduceat(
                bits[indexes], offsets[:-1][non_empty]
            )
        return lengths

    def predict(self, texts: pa.Array) -> tuple:
        """Return each text's predicted language, its posterior under uniform priors, and its bits per byte."""
        if not self.trees:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts)),
            )
        lengths = self.code_lengths(texts)
        min_bits = lengths.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - lengths).sum(axis=1)
        bits_per_byte = min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1)
        best_lang = pa.array(list(self.trees)).take(lengths.argmin(axis=1))
        if_has_letter = partial(pc.if_else, pc.match_substring_regex(texts, r"\pL"))
        return (
            if_has_letter(best_lang, UNDETERMINED),
            if_has_letter(posterior, 0.0),
            if_has_letter(bits_per_byte, None),
        )


def train_language_model(
    labelled: DataFrame,
    order: int = 4,
    sample_per_language: int = 2_000,
    model_grams: int = 2_000_000,
) -> LanguageModel:
    """Train a model on ``doc_id``, ``text`` and ``lang``. Rows with a null ``lang`` or no text add no n-grams.

    About ``sample_per_language`` whole documents are sampled per language, using a hash of their ids. To bound the
    model size, ``model_grams`` is split evenly across languages and each keeps its most frequent n-grams.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.select("doc_id", "lang", sanitize_text().alias("text")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = (
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rates = [
        (lang, lang_id, sample_per_language / n_docs)
        for lang_id, (lang, n_docs) in enumerate(lang_counts)
    ]
    rates = broadcast(
        create_literal_table(spark, rates, "lang string, language int, rate double")
    )
    sample = (
        labelled.join(rates, "lang")
        .filter(deterministic_uniform("doc_id") < col("rate"))
        .select("language", "text")
    )

    suffixes = ", ".join(
        f"gram & {256**length - 1} | {256**length}" for length in range(1, order + 2)
    )
    counts = (
        sample.mapInArrow(
            partial(_count_ngrams, order), "language int, gram long, n long"
        )
        .selectExpr("language", f"explode(array({suffixes})) AS gram", "n")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # A suffix is at least as frequent as its n-gram and numerically smaller, so retained n-grams keep their suffixes.
    ranked = with_running_totals(
        counts, [desc("n"), "gram"], "language", position=lit(1)
    )
    top_ngrams = ranked.filter(
        col("position") <= model_grams // max(len(lang_counts), 1)
    )
    table = top_ngrams.drop("position").toArrow().sort_by("gram")
    trees = {}
    for lang_id, (lang, _) in enumerate(lang_counts):
        if lang_table := table.filter(pc.equal(table["language"], lang_id)):
            trees[lang] = ContextTree(
                lang_table["gram"].to_numpy(), lang_table["n"].to_numpy(), order
            )
    return LanguageModel(order, trees)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for span in slice_texts(texts):
                ngrams, counts = np.unique(
                    extract_byte_ngrams(texts[span], order)[0], return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` and ``bits_per_byte``, using only the full text and no shuffle.

    Null texts and texts without letters get ``und`` with score 0 and null bits, as does every text if the model has
    no languages. Ties go to the language that sorts first. Duplicate rows get the same prediction.
    """
    return annotate_texts(
        documents, model.predict, "lang_pred string, score double, bits_per_byte double"
    )
