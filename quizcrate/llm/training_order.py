"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed permutation assigns
each sequence a slot, and each shard stores a range of slots at a fixed stride. A trainer reads the shards
sequentially and only needs a slot number to resume.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id

from quizcrate.llm.arrays import lengths_to_offsets, pack_bytes, concat_ranges
from quizcrate.llm.frames import fits_broadcast, workspace
from quizcrate.llm.permutation import permute
from quizcrate.llm.tokens import Vocabulary, select_texts_to_encode
from quizcrate.operators.files import Batches, map_batches, iter_tuples
from quizcrate.operators.groups import with_running_totals
from quizcrate.runtime import Materializer, as_struct, default_settings, read_parquet
from quizcrate.storage import Folder, Location, unique_name

LAYOUT_FILE = "layout.json"
INDEX_SCHEMA = "slot long, sequence_id long, shard int, byte_offset long, n_tokens int, ids_crc32 long"
_SEQUENCES_PER_BLOCK = 16
_BLOCK_SCHEMA = "first_doc_id long, first_crc32 long, n_tokens long, ids binary"
_WIDE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. The last sequence in the token stream is padded with ``end_id``."""

    n_tokens: int
    sequence_length: int
    slots_per_shard: int
    id_type: str
    end_id: int
    key: str

    @property
    def n_slots(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_slots // self.slots_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    def slots(self, shard: int) -> range:
        return range(
            shard * self.slots_per_shard,
            min((shard + 1) * self.slots_per_shard, self.n_slots),
        )


def shard_path(shard: int) -> str:
    return f"shards/{shard:08d}.bin"


def write_training_order(
    documents: DataFrame,
    vocabulary: Vocabulary,
    output: Location,
    key: str,
    sequence_length: int = 2048,
    slots_per_shard: int = 8192,
    waves: int = 4,
) -> DataFrame:
    """Write ``shards/``, ``index/`` and finally ``layout.json`` to a new folder. Return the index, one row per slot.

    The token stream contains each row's full text followed by ``end_id``, ordered by ``doc_id`` (nulls first), so the
    output is independent of partitioning. Null text is treated as empty. Rows with duplicate ids are all written in
    full, but may not be adjacent. Empty input produces a layout with no shards.

    Texts are tokenized once. The shards are then written in ``waves`` passes, so executor disks only hold the
    shuffle data for one pass at a time.
    """
    if min(sequence_length, slots_per_shard, waves) < 1:
        raise ValueError("sequence_length, slots_per_shard and waves must be positive")
    spark = documents.sparkSession
    output = Folder(output)
    id_type = vocabulary.id_type.str
    if any(output.children()):
        raise FileExistsError(f"{output} is not empty")
    with default_settings(spark, _WIDE_ROW_SETTINGS), workspace(
        spark
    ) as persist, output.temporary("_drafts") as staging_dir:
        encoded = select_texts_to_encode(documents).mapInArrow(
            partial(_tokenize_into_blocks, vocabulary, sequence_length), _BLOCK_SCHEMA
        )
        blocks = persist(encoded.withColumn("block", monotonically_increasing_id()))
        n_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
        layout = ShardLayout(
            n_tokens, sequence_length, slots_per_shard, id_type, vocabulary.end_id, key
        )
        blocks, write_partition, index_dirs = (
            _with_slots(blocks, layout, persist),
            partial(_write_shards, layout, output, staging_dir),
            [],
        )
        for start_shard, stop_shard in pairwise(
            sorted({layout.n_shards * wave // waves for wave in range(waves + 1)})
        ):
            # Slots are contiguous, so the range partition bounds are known without sampling.
            fragments = (
                _fragments(
                    blocks,
                    layout,
                    range(start_shard * slots_per_shard, stop_shard * slots_per_shard),
                )
                .repartitionById(
                    stop_shard - start_shard,
                    expr(f"int(slot DIV {slots_per_shard:d} - {start_shard})"),
                )
                .sortWithinPartitions("slot", "start")
            )
            index_dirs.append(output / f"index/from-{start_shard:08d}")
            map_batches(fragments, write_partition, INDEX_SCHEMA).write.parquet(
                index_dirs[-1].uri
            )
    output.write(LAYOUT_FILE, json.dumps(asdict(layout), indent=2).encode())
    return read_parquet(spark, index_dirs, as_struct(INDEX_SCHEMA))


def _with_slots(
    blocks: DataFrame, layout: ShardLayout, persist: Materializer
) -> DataFrame:
    """Add each block's ``start`` offset in the token stream and the ``slots`` of the sequences it overlaps."""
    end_offsets = with_running_totals(
        blocks.drop("ids"), ["first_doc_id", "first_crc32", "block"], end="n_tokens"
    )
    block_slots = persist(
        end_offsets.mapInArrow(
            partial(_compute_slots, layout), "block long, start long, slots array<long>"
        )
    )
    if fits_broadcast(block_slots):
        return blocks.join(broadcast(block_slots), "block")
    return persist(blocks.join(block_slots, "block"))


def _compute_slots(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks in batches:
        ends = blocks["end"].to_numpy()
        starts = ends - blocks["n_tokens"].to_numpy()
        first_sequence_ids = starts // layout.sequence_length
        counts = (ends - 1) // layout.sequence_length - first_sequence_ids + 1
        slots = permute(
            concat_ranges(first_sequence_ids, counts), layout.n_slots, layout.key
        )
        yield pa.record_batch(
            {
                "block": blocks["block"],
                "start": starts,
                "slots": pa.ListArray.from_arrays(lengths_to_offsets(counts), slots),
            }
        )


def _tokenize_into_blocks(
    vocabulary: Vocabulary, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into blocks. Consecutive document ids are adjacent in the stream, so they can share blocks."""
    for doc_ids, ids, offsets in vocabulary.encode(batches):
        is_consecutive = (
            pc.equal(pc.subtract(doc_ids[1:], doc_ids[:-1]), 1)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        run_starts = np.flatnonzero(np.append(True, ~is_consecutive))
        checksums = np.array(
            [
                zlib.crc32(ids[offsets[start] : offsets[start + 1]])
                for start in run_starts
            ]
        )
        bounds = np.union1d(
            np.append(offsets[run_starts], len(ids)),
            np.arange(0, len(ids), _SEQUENCES_PER_BLOCK * length),
        )
        run_indices = np.searchsorted(offsets[run_starts], bounds[:-1], "right") - 1
        yield pa.record_batch(
            {
                "first_doc_id": doc_ids.take(run_starts[run_indices]),
                "first_crc32": checksums[run_indices],
                "n_tokens": np.diff(bounds),
                "ids": pack_bytes(ids.astype(vocabulary.id_type), bounds),
            }
        )


def _fragments(blocks: DataFrame, layout: ShardLayout, slots: range) -> DataFrame:
    """Split blocks at sequence boundaries and return ``(slot, sequence_id, start, ids)`` for the given slots."""
    length = layout.sequence_length
    bytes_per_id = np.dtype(layout.id_type).itemsize
    return (
        blocks.selectExpr("start", "ids", "posexplode(slots) AS (part, slot)")
        .filter(col("slot").between(slots.start, slots.stop - 1))
        .selectExpr("*", f"part * {length} - start % {length} AS skipped")
        .selectExpr(
            "slot",
            f"start DIV {length} + part AS sequence_id",
            "start",
            f"substr(ids, 1 + greatest(skipped, 0) * {bytes_per_id}, ({length} + least(skipped, 0)) * {bytes_per_id}) AS ids",
        )
    )


def _write_shards(
    layout: ShardLayout, output: Folder, drafts: str, batches: Batches
) -> Iterator[tuple]:
    """Write each shard to a staging file and rename it when complete, so failed or duplicate task attempts are safe."""
    pad_bytes = np.array(layout.end_id, layout.id_type).tobytes()
    for shard, fragments in groupby(
        iter_tuples(batches), lambda fragment: fragment[0] // layout.slots_per_shard
    ):
        staging_path = f"{drafts}/{unique_name('shard')}"
        byte_offset = 0
        with output.create(staging_path) as file:
            for (slot, sequence_id), parts in groupby(
                fragments, lambda fragment: fragment[:2]
            ):
                n_tokens = min(
                    layout.sequence_length,
                    layout.n_tokens - sequence_id * layout.sequence_length,
                )
                record = b"".join(part[-1] for part in parts) + pad_bytes * (
                    layout.sequence_length - n_tokens
                )
                yield slot, sequence_id, shard, byte_offset, n_tokens, zlib.crc32(
                    record
                )
                byte_offset += file.write(record)
        if byte_offset != layout.stride * len(layout.slots(shard)):
            raise EOFError(f"the tokens of shard {shard} ended early")
        output.move(staging_path, shard_path(shard))


def read_layout(folder: Location) -> ShardLayout:
    return ShardLayout(**json.loads(Folder(folder).read(LAYOUT_FILE)))


def read_sequences(folder: Location, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield training sequences starting at ``first_slot``, using one seek followed by sequential reads."""
    folder, layout = Folder(folder), read_layout(folder)
    for shard in range(first_slot // layout.slots_per_shard, layout.n_shards):
        n_skipped = max(first_slot - layout.slots(shard).start, 0)
        with folder.open(shard_path(shard)) as file:
            file.seek(min(n_skipped, len(layout.slots(shard))) * layout.stride)
            for slot in layout.slots(shard)[n_skipped:]:
                if len(record := file.read(layout.stride)) < layout.stride:
                    raise EOFError(f"{shard_path(shard)} ends within slot {slot}")
                yield np.frombuffer(record, layout.id_type)
