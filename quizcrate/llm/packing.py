"""Pack tokenised documents into training sequences with minimal padding and splitting."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    sort_array,
    struct,
)

from quizcrate.llm.arrays import lengths_to_offsets, pack_bytes, concat_ranges
from quizcrate.llm.bins import size_histogram, assign_bins
from quizcrate.llm.frames import workspace
from quizcrate.llm.patterns import plan_sequences
from quizcrate.llm.tokens import Vocabulary, select_texts_to_encode
from quizcrate.operators.joins import skew_join
from quizcrate.runtime import materialize

_PIECE_KEY = ["doc_id", "piece", "ids_crc32"]


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids, ids_crc32)``, where ``ids`` are little-endian 32-bit token ids.

    Only documents longer than ``capacity`` tokens are split, and every piece after the first is full. A null or empty
    text yields one piece with just the end token. Each row is a separate document, even with a null or duplicate id.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    pieces = select_texts_to_encode(documents).mapInArrow(
        partial(_tokenize_and_split, vocabulary, capacity), schema
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, token_ids, doc_offsets in vocabulary.encode(batches):
        n_pieces = -(-np.diff(doc_offsets) // capacity)
        doc_indexes = np.repeat(np.arange(len(doc_ids)), n_pieces)
        piece_indexes = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.where(
            piece_indexes == 0,
            (np.diff(doc_offsets)[doc_indexes] - 1) % capacity + 1,
            capacity,
        )
        piece_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indexes),
                "piece": piece_indexes.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_indexes],
                "length": lengths,
                "ids": pack_bytes(token_ids, piece_offsets),
            }
        )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` per piece, without shuffling tokens.

    Only the length histogram is collected. Pieces of equal length are assigned in id order, so the result does not
    depend on partitioning. Within a sequence, pieces are laid out contiguously from offset 0, longest first.
    """
    with workspace(pieces.sparkSession) as checkpoint:
        pieces = checkpoint(
            pieces.select("doc_id", "piece", "start", "length", "ids_crc32")
        )
        histogram = size_histogram(pieces, "length")
        if max(histogram, default=0) > capacity:
            raise ValueError(
                f"a piece of {max(histogram)} tokens exceeds the capacity of {capacity}"
            )
        binned = assign_bins(
            pieces, "length", _PIECE_KEY, plan_sequences(histogram, capacity)
        )
        bin_window = Window.partitionBy("bin").orderBy(desc("length"), *_PIECE_KEY)
        end = F.sum("length").over(bin_window.rowsBetween(Window.unboundedPreceding, 0))
        return materialize(
            binned.withColumn("offset", end - col("length")).withColumnRenamed(
                "bin", "sequence_id"
            )
        )


def assemble_sequences(pieces: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, doc_ids, lengths)``: each sequence's tokens and boundaries for attention masks."""
    join_key = struct(*_PIECE_KEY, "length").alias("key")
    piece_tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    parts = sort_array(
        collect_list(struct("offset", "key.doc_id", "key.length", "ids"))
    ).alias("parts")
    return (
        skew_join(
            assignments.select(join_key, "sequence_id", "offset"), piece_tokens, "key"
        )
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
