"""Skew-resistant equi-joins that distribute hot keys across multiple tasks."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, posexplode, xxhash64

from quizcrate.runtime import estimate_task_count

ROWS_PER_SALT_BUCKET_SETTING = "spark.quizcrate.join.rowsPerLane"
DEFAULT_ROWS_PER_SALT_BUCKET = 25_000
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT_BUCKET = 50

Keys = str | Sequence[str]


def as_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def skew_join(
    left: DataFrame, right: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Return ``left.join(right, on, how)``, planned so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Joining to an aggregate on the same key, or aggregating on it
    afterwards, silently disables the split. Adding the key's hash to the join condition matches the same rows,
    but gives the join its own shuffles and a cheap leading sort key. A small side is still broadcast.
    """
    join_keys = as_key_list(on)
    key_hash = f"hash({', '.join(join_keys)}) AS _key_hash"
    left = left.selectExpr("*", key_hash)
    right = right.selectExpr("*", key_hash)
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


@dataclass(frozen=True)
class HotKeys:
    """Values of ``column`` with too many rows for one task. ``lanes`` maps their hashes to salt bucket counts."""

    column: str
    lanes: dict[int, int]

    def lane_count_sql(self) -> str:
        hashes_by_count = defaultdict(list)
        for key_hash, n_buckets in self.lanes.items():
            hashes_by_count[n_buckets].append(f"{key_hash}L")
        cases = [
            f"WHEN xxhash64({self.column}) IN ({', '.join(hashes)}) THEN {n_buckets}"
            for n_buckets, hashes in hashes_by_count.items()
        ]
        return f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1"

    def spread(self, df: DataFrame, by: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets (``_lane``)."""
        return df.selectExpr(
            "*",
            f"pmod(hash({by}, spark_partition_id()), {self.lane_count_sql()}) AS _lane",
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets (``_lane``)."""
        return df.selectExpr(
            "*", f"explode(sequence(0, {self.lane_count_sql()} - 1)) AS _lane"
        )


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    return find_hot_keys_per_column(df, column)[0]


def find_hot_keys_per_column(
    df: DataFrame, *columns: str, key: Callable[[str], Column] = col
) -> list[HotKeys]:
    """Detect each column's hot keys from one small sample. ``key`` maps a column name to its join key expression.

    Collects at most ``MAX_HOT_KEYS * len(columns)`` keys in total. Any key beyond that limit accounts for less
    than a ten-thousandth of the rows and is joined without salting.
    """
    spark = df.sparkSession
    rows_per_bucket = int(
        spark.conf.get(ROWS_PER_SALT_BUCKET_SETTING, str(DEFAULT_ROWS_PER_SALT_BUCKET))
    )
    samples_per_bucket = min(rows_per_bucket, _SAMPLED_ROWS_PER_SALT_BUCKET)
    top_key_counts = (
        df.select(*columns)
        .sample(samples_per_bucket / rows_per_bucket, seed=0)
        .select(posexplode(array(*[xxhash64(key(column)) for column in columns])))
        .groupBy("pos", "col")
        .count()
        .filter(col("count") > samples_per_bucket)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS * len(columns))
    )
    hot_keys = [HotKeys(column, {}) for column in columns]
    max_buckets = 4 * estimate_task_count(spark)
    for column_index, key, count in top_key_counts:
        hot_keys[column_index].lanes[key] = min(
            2 ** math.ceil(math.log2(count / samples_per_bucket)), max_buckets
        )
    return hot_keys


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    hot_keys: HotKeys,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join, salting ``hot_keys`` in ``left`` and replicating their ``right`` rows to each bucket.

    This covers cases that AQE cannot: stateful streams, where it is disabled, and joins with small inputs but
    a large output, such as copying one image to every owner. ``hot_keys`` only affects performance.

    The salt is derived from the ``salt_by`` column and the source partition id, which also spreads identical
    rows. Unlike a random salt, it is deterministic across task retries.
    """
    if not hot_keys.lanes:
        return skew_join(left, right, on, how)
    return skew_join(
        hot_keys.spread(left, salt_by),
        hot_keys.copy(right),
        [*as_key_list(on), "_lane"],
        how,
    ).drop("_lane")
