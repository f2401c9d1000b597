"""Exact co-occurrence counts for pairs of values that share more than one group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from quizcrate.operators.joins import skew_join, union_all
from quizcrate.runtime import checkpoint, estimate_task_count

WIDE_GROUP_THRESHOLD = 256
_MAX_MASKED_GROUPS = 16


def find_frequent_pairs(
    memberships: DataFrame, wide_threshold: int = WIDE_GROUP_THRESHOLD
) -> DataFrame:
    """Return ``(a, b, n_both, n_a, n_b)`` for values ``a < b`` that co-occur in at least two groups.

    ``memberships`` must contain distinct, non-null ``(group, value)`` rows and is read several times.

    Enumerating every pair in every group would be quadratic in the size of the largest group. These
    optimizations avoid that while keeping the result exact:

    * Values that occur only once are pruned, and groups with identical values are expanded only once.
    * The widest groups are never expanded. Each value has a bitmask of those it belongs to, so their
      contribution to a pair's count is the number of bits set in both masks.
    * Any remaining wide group is split into baskets of about ``wide_threshold`` values, processed in parallel.
    """
    df = memberships.toDF("group", "value")
    wide_groups = df.groupBy("group").count().filter(col("count") > wide_threshold)
    widest_ids = [
        row["group"]
        for row in wide_groups.orderBy(desc("count"), "group").take(
            _MAX_MASKED_GROUPS + 1
        )
    ]
    with_bits = df.withColumn("bit", _group_bitmask(widest_ids[:_MAX_MASKED_GROUPS]))
    frequent_values = checkpoint(
        with_bits.groupBy("value")
        .agg(count("*").alias("n"), bit_or("bit").alias("mask"))
        .filter("n > 1")
    )

    unmasked = skew_join(with_bits.filter("bit = 0"), frequent_values, "value")
    if len(widest_ids) > _MAX_MASKED_GROUPS:
        n_baskets = expr(f"int(nvl(ceil(count / {wide_threshold:d}), 1))")
        baskets = checkpoint(
            _build_baskets(skew_join(unmasked, wide_groups, "group", "left"), n_baskets)
        )
        candidates = [_pairs_within_baskets(baskets), _pairs_across_baskets(baskets)]
    else:
        candidates = [_pairs_within_baskets(_build_baskets(unmasked, lit(1)))]
    if len(widest_ids) > 1:
        candidates.append(_pairs_in_two_masked_groups(frequent_values))
    return (
        union_all(candidates)
        .groupBy("a", "b")
        .agg(F.sum("groups").alias("groups"))
        .selectExpr(
            "a.value", "b.value", "groups + bit_count(a.mask & b.mask)", "a.n", "b.n"
        )
        .toDF("a", "b", "n_both", "n_a", "n_b")
        .filter("n_both > 1")
    )


def _group_bitmask(masked_groups: list) -> Column:
    """Map each masked group to a unique bit flag, and all other groups to 0."""
    bit = lit(0)
    for index, group in enumerate(masked_groups):
        bit = when(col("group") == group, 1 << index).otherwise(bit)
    return bit


def _build_baskets(memberships: DataFrame, n_baskets: Column) -> DataFrame:
    """Hash each group's values into ``n_baskets`` sorted arrays, numbered by ``index``."""
    by_basket = memberships.groupBy(
        "group",
        n_baskets.alias("n_baskets"),
        pmod(F.hash("value"), n_baskets).alias("index"),
    )
    return by_basket.agg(
        sort_array(collect_list(struct("value", "n", "mask"))).alias("basket")
    )


def _pairs_within_baskets(baskets: DataFrame) -> DataFrame:
    return (
        baskets.filter("size(basket) > 1")
        .groupBy("basket")
        .agg(count("*").alias("groups"))
        .selectExpr("*", "posexplode(basket) AS (earlier, b)")
        .selectExpr("explode(slice(basket, 1, earlier)) AS a", "b", "groups")
    )


def _pairs_across_baskets(baskets: DataFrame) -> DataFrame:
    """Return pairs of values from different baskets of the same group."""
    replicated = baskets.selectExpr("*", "explode(sequence(0, n_baskets - 1)) AS other")
    lower = replicated.filter("index < other").selectExpr(
        "group", "index AS low", "other AS high", "basket AS xs"
    )
    upper = replicated.filter("index > other").selectExpr(
        "group", "other AS low", "index AS high", "basket AS ys"
    )
    join_keys = ["group", "low", "high"]
    return (
        lower.join(upper, join_keys)
        .repartition(estimate_task_count(baskets.sparkSession), *join_keys)
        .selectExpr("explode(xs) AS x", "ys")
        .selectExpr("x", "explode(ys) AS y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "1L AS groups")
    )


def _pairs_in_two_masked_groups(frequent_values: DataFrame) -> DataFrame:
    """Return pairs that share at least two masked groups. All of them are frequent, so none is discarded later."""
    set_bits = f"filter(transform(sequence(0, {_MAX_MASKED_GROUPS - 1}), i -> mask & shiftleft(1, i)), bit -> bit > 0)"
    overlaps = (
        frequent_values.filter("bit_count(mask) > 1")
        .withColumn("first", explode(expr(set_bits)))
        .withColumn("second", explode(expr(set_bits)))
        .filter("first < second")
        .selectExpr("first | second", "struct(value, n, mask)")
    )
    joined = skew_join(
        overlaps.toDF("overlap", "a"), overlaps.toDF("overlap", "b"), "overlap"
    )
    return joined.filter("a.value < b.value").selectExpr("a", "b", "0L AS groups")
