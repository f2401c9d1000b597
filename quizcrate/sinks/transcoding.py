"""Transcode files with a fixed-rate codec such as Base64, splitting large files across tasks."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from quizcrate.operators.files import Batches, for_each_partition, spread, iter_tuples
from quizcrate.storage import BLOCK_BYTES, Folder


class Codec(NamedTuple):
    """``convert`` maps every ``unit_in`` bytes to ``unit_out`` bytes. Only the last unit may be shorter."""

    convert: Callable[[bytes], bytes]
    unit_in: int
    unit_out: int


def transcode(
    files: DataFrame,
    sources: Folder,
    targets: Folder,
    code: Codec,
    slice_bytes: int | None,
) -> None:
    """Write each new ``target`` as ``head``, ``length`` bytes transcoded from ``source`` at ``start``, and ``tail``.

    Task retries are idempotent. If ``slice_bytes`` is None, or the target folder is not mounted and so does
    not support range writes, each file is streamed by a single task.
    """
    use_slices = slice_bytes is not None and targets.is_mounted
    step = (
        max(slice_bytes // code.unit_in, 1) * code.unit_in
        if use_slices
        else "greatest(length, 1)"
    )
    slices = files.selectExpr(
        "*", f"explode(sequence(0L, greatest(length - 1, 0), {step})) AS first"
    ).selectExpr(
        "source",
        "start",
        "length",
        "target",
        "head",
        "tail",
        "first",
        f"least(first + {step}, length) AS stop",
    )
    for_each_partition(
        spread(slices, "target", "first"),
        partial(_write_slices, sources, targets, code),
    )


def _write_slices(
    sources: Folder, targets: Folder, code: Codec, batches: Batches
) -> None:
    block_bytes = BLOCK_BYTES // code.unit_in * code.unit_in
    for (
        source,
        start,
        length,
        target,
        head,
        tail,
        slice_start,
        slice_end,
    ) in iter_tuples(batches):
        offset = (
            len(head) + slice_start // code.unit_in * code.unit_out
            if slice_start
            else 0
        )
        with sources.open(source) as reader, targets.open_range(
            target, offset
        ) as writer:
            reader.seek(start + slice_start)
            writer.write(b"" if slice_start else head)
            for position in range(slice_start, slice_end, block_bytes):
                read_size = min(block_bytes, slice_end - position)
                if len(block := reader.read(read_size)) < read_size:
                    raise OSError(f"{source} is shorter than its recorded size")
                writer.write(code.convert(block))
            writer.write(tail if slice_end == length else b"")
