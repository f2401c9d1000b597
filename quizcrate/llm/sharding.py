"""Shard a corpus using best-fit-decreasing bin packing, keeping each group of documents in a single shard."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    crc32,
    lit,
    md5,
    octet_length,
    unhex,
    zeroifnull,
)

from quizcrate.functions.scalars import ColumnLike, as_column
from quizcrate.llm.bins import (
    BinGroup,
    best_fit_decreasing,
    size_histogram,
    assign_bins,
)
from quizcrate.llm.frames import workspace
from quizcrate.operators.groups import with_running_totals
from quizcrate.operators.joins import skew_join
from quizcrate.runtime import materialize

RECORD_OVERHEAD_BYTES = 16


def shard_by_capacity(
    documents: DataFrame, capacity: int, group_key: ColumnLike = "text"
) -> DataFrame:
    """Bin-pack documents into shards of ``capacity`` bytes and return ``(doc_id, size, text_crc32, shard, slot)``.

    A document's size is its UTF-8 byte length plus 16. Documents with the same ``group_key`` get consecutive slots in
    one shard; a group that exceeds the capacity gets its own shard. Slots are numbered from 0 within each shard. Ties
    are broken by group digest and then ``doc_id``. Null text has zero length and a null checksum, and null keys form
    their own group. Every row gets a slot, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return _assign_shards(
        documents, group_key, lambda histogram: best_fit_decreasing(histogram, capacity)
    )


def shard_evenly(
    documents: DataFrame, n_shards: int, group_key: ColumnLike = "text"
) -> DataFrame:
    """Like ``shard_by_capacity``, but use the minimum capacity at which ``n_shards`` shards could hold all documents.

    The few groups that best fit cannot place at that capacity go to the least-loaded shards, so a shard exceeds the
    capacity by less than the size of one such group.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    return _assign_shards(
        documents,
        group_key,
        lambda histogram: best_fit_decreasing(
            histogram, compute_target_shard_size(histogram, n_shards), n_shards
        ),
    )


def compute_target_shard_size(histogram: Mapping[int, int], n_shards: int) -> int:
    """Return the mean shard size, rounded up, excluding shards occupied by a single oversized group."""
    total = sum(size * count for size, count in histogram.items())
    for size, count in sorted(histogram.items(), reverse=True):
        if size * n_shards <= total:
            break
        total = total - size * count
        n_shards = n_shards - count
    return -(-total // n_shards)


def _assign_shards(
    documents: DataFrame,
    group_key: ColumnLike,
    pack_bins: Callable[[dict[int, int]], list[BinGroup]],
) -> DataFrame:
    """Assign each document a shard and slot. Text is read once; only metadata such as digests and sizes is shuffled."""
    metadata = documents.select(
        "doc_id",
        (zeroifnull(octet_length("text")).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32("text").alias("text_crc32"),
        coalesce(unhex(md5(as_column(group_key).cast("string"))), lit(b"")).alias(
            "digest"
        ),
    )
    with workspace(documents.sparkSession) as persist:
        rows = persist(metadata)
        groups = persist(rows.groupBy("digest").agg(F.sum("size").alias("group_size")))
        shards = assign_bins(
            groups,
            "group_size",
            ["digest"],
            pack_bins(size_histogram(groups, "group_size")),
        )
        assignments = persist(
            skew_join(rows, shards.selectExpr("digest", "int(bin) AS shard"), "digest")
        )
        numbered = with_running_totals(
            assignments, ["digest", "doc_id", "text_crc32"], "shard", position=lit(1)
        )
        return materialize(
            numbered.selectExpr(
                "doc_id", "size", "text_crc32", "shard", "position - 1 AS slot"
            )
        )
