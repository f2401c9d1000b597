"""Skew-resistant group operations that avoid shuffling all of a group's rows to one task."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from quizcrate.functions.scalars import ColumnLike, as_column, zero_if_null
from quizcrate.operators.joins import Keys, as_key_list, skew_join
from quizcrate.runtime import (
    Materializer,
    checkpoint,
    ship_package,
    estimate_task_count,
)


def with_group_totals(df: DataFrame, by: Keys, *agg_exprs: Column) -> DataFrame:
    """Add group aggregates to each row, like a window partitioned on ``by``. Rows with a null key get nulls.

    A window would sort a skewed group in one task. This aggregates and joins back instead, which reads
    ``df`` twice, so checkpoint it first if it is expensive to compute.
    """
    return skew_join(df, df.groupBy(*as_key_list(by)).agg(*agg_exprs), by, "left")


def top_per_group(
    df: DataFrame, by: Keys, order_by: Sequence[ColumnLike], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit to every input partition before the shuffle, so skewed groups stay small.
    """
    position = row_number().over(
        Window.partitionBy(*as_key_list(by)).orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnLike], by: Keys = (), **amounts: ColumnLike
) -> DataFrame:
    """Add an inclusive cumulative sum of each named amount, grouped by the non-null keys ``by``.

    Pass ``position=F.lit(1)`` to number the rows. ``order_by`` should leave no ties.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition is summed
    independently, then offset by its group's total from preceding partitions. Only a partition's first group
    can start in an earlier one, so the broadcast offset table has at most one row per partition.
    """
    group_cols = ["_group", *as_key_list(by)]
    n_partitions = estimate_task_count(df.sparkSession)
    # Range boundaries are sampled, so checkpoint to give both passes below the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(n_partitions, *as_key_list(by), *order_by).withColumns(
            {"_range": spark_partition_id(), "_group": lit(0)}
            | {name: as_column(amount).cast("long") for name, amount in amounts.items()}
        )
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range", *group_cols)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            "_range",
            *group_cols,
            *[
                F.sum(name).over(offset_window).alias(f"_shift_{name}")
                for name in amounts
            ],
        )
        .dropna(how="all", subset=[f"_shift_{name}" for name in amounts])
    )
    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning on the range id would put several ranges in one task and leave other tasks idle.
    repartitioned = partitioned.repartitionById(n_partitions, "_range")
    return repartitioned.join(
        broadcast(offsets), ["_range", *group_cols], "left"
    ).select(
        *df.columns,
        *[
            (
                zero_if_null(f"_shift_{name}")
                + zero_if_null(F.sum(name).over(running_window))
            ).alias(name)
            for name in amounts
        ],
    )


def with_row_numbers(
    df: DataFrame, by: str, order_by: Sequence[str], materializer: Materializer
) -> DataFrame:
    """Materialize ``df`` and add a 1-based row number, ``position``, grouped by the non-null key ``by``.

    As in ``with_running_totals``, a large group spans many range partitions. Here each partition is numbered by
    the task that sorts it, so the rows are shuffled only once.
    """
    ship_package(df.sparkSession)
    partitioned = (
        df.repartitionByRange(estimate_task_count(df.sparkSession), by, *order_by)
        .sortWithinPartitions(by, *order_by)
        .withColumn("_range", spark_partition_id())
    )
    numbered = materializer(
        partitioned.mapInArrow(
            partial(_number_rows_in_partition, by),
            partitioned.selectExpr("*", "0L AS position").schema,
        )
    )
    offset_window = (
        Window.partitionBy(by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        numbered.groupBy("_range", by)
        .count()
        .select("_range", by, F.sum("count").over(offset_window).alias("_shift"))
    )
    return numbered.join(
        broadcast(materializer(offsets.dropna())), ["_range", by], "left"
    ).select(*df.columns, (col("position") + zero_if_null("_shift")).alias("position"))


def _number_rows_in_partition(
    by: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a 1-based row number, ``position``, that restarts whenever the value of ``by`` changes."""
    last_key, last_position = None, 0
    for batch in filter(len, batches):
        keys, indices = batch[by], np.arange(len(batch))
        is_group_start = np.append(
            keys[0].as_py() != last_key, pc.not_equal(keys[1:], keys[:-1])
        )
        positions = (
            indices
            + 1
            - np.maximum.accumulate(np.where(is_group_start, indices, -last_position))
        )
        last_key = keys[-1].as_py()
        last_position = positions[-1]
        yield batch.append_column("position", pa.array(positions))


def collect_sorted_lists(
    pairs: DataFrame, keys: DataFrame, key_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Join ``keys`` to ``pairs`` and collect each key's values into a sorted array, with nulls last.

    Duplicate and null values are preserved, and a duplicate key in ``keys`` repeats its values. Both sides are
    pre-aggregated to counts before the shuffle, so a key's task receives each distinct value only once.
    """
    count_struct = struct(
        isnull(value_col).alias("last"), col(value_col).alias("value"), "count"
    )
    value_counts = (
        pairs.groupBy(key_col, value_col)
        .count()
        .groupBy(key_col)
        .agg(collect_list(count_struct).alias("tallies"))
    )
    key_counts = keys.groupBy(key_col).agg(count("*").alias("key_rows"))
    repeated_values = transform(
        sort_array("tallies"),
        lambda entry: array_repeat(
            entry["value"], (entry["count"] * col("key_rows")).cast("int")
        ),
    )
    return value_counts.join(key_counts, key_col).select(
        key_col, flatten(repeated_values).alias(output_col)
    )
