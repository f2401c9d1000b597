"""Running a little file I/O for each row of a DataFrame, on the executors."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quizcrate.runtime import ship_package, estimate_task_count

_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 8 << 20

Batches = Iterable[pa.RecordBatch]


def spread(rows: DataFrame, *by: str) -> DataFrame:
    """Share rows that stand for files among all tasks.

    Such rows are tiny, so adaptive execution would otherwise pack thousands of files into one task.
    """
    return rows.repartition(estimate_task_count(rows.sparkSession), *by)


def repartition_sorted(rows: DataFrame, *by: str, n_bytes: int = 0) -> DataFrame:
    """Like ``spread``, with each partition sorted by all columns and closed by a row of nulls.

    The first column must not be null otherwise. Read the partitions through ``until_closed``.
    """
    n_tasks, (first, *others) = (
        estimate_task_count(rows.sparkSession, n_bytes),
        rows.columns,
    )
    closing = rows.sparkSession.range(0, n_tasks, numPartitions=1).selectExpr(
        "int(id) AS _task"
    )
    return (
        rows.withColumn("_task", pmod(F.hash(*by), n_tasks))
        .unionByName(closing, allowMissingColumns=True)
        .repartitionById(n_tasks, "_task")
        .sortWithinPartitions(asc_nulls_last(first), *others)
        .drop("_task")
    )


def read_until_sentinel(batches: Batches) -> Batches:
    """The batches of a ``spread_sorted`` partition. Raises instead of ending if its closing row is missing.

    When an executor dies between two batches, its Python worker sees an ordinary end of input. Without this
    check, the worker would take the rows so far for all, and publish a file that is cut short.
    """
    closed = False
    for batch in filter(len, batches):
        closed = batch.column(0).null_count > 0
        yield batch[:-1] if closed else batch
    if not closed:
        raise EOFError("the partition's rows ended early")


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[tuple] | None], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain tuples, which are sent back in bounded batches."""
    ship_package(rows.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)
    return rows.mapInArrow(
        lambda batches: _to_record_batches(work(batches) or (), arrow_schema), struct
    )


def flat_map(
    rows: DataFrame, work: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """The tuples that ``work`` yields when it is called with the columns of each row."""
    return map_batches(
        rows,
        lambda batches: (out for row in iter_tuples(batches) for out in work(*row)),
        schema,
    )


def for_each_partition(rows: DataFrame, work: Callable[[Batches], None]) -> None:
    """Run ``work`` now on each partition's batches, for its effect. It must be safe to run twice."""
    map_batches(rows, work, "unused int").write.format("noop").mode("append").save()


def iter_tuples(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    payloads = [
        index for index, field in enumerate(schema) if pa.types.is_binary(field.type)
    ]
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += sum(len(row[index] or b"") for index in payloads)
        if len(held) >= _MAX_BATCH_ROWS or held_bytes >= _MAX_BATCH_BYTES:
            yield pa.record_batch(list(zip(*held)), schema)
            held, held_bytes = [], 0
    if held:
        yield pa.record_batch(list(zip(*held)), schema)
