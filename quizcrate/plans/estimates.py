"""Capacity planning from mergeable sketches, whose size does not grow with the data."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from quizcrate.functions.scalars import month_start
from quizcrate.operators.joins import union_all
from quizcrate.plans.profiles import qualified_owner_ids
from quizcrate.plans.records import cohort_containers, join_records, revisions
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.sources.snapshot import Snapshot

# 2^14 registers give a standard error of about 0.8%.
_HLL_BITS = 14

# Key columns of the export's large joins and aggregations.
SHUFFLE_KEYS = [
    ("pool", "ownerId"),
    ("challenge", "ownerId"),
    ("item", "poolId"),
    ("challenge_item", "challengeId"),
    ("challenge_item", "itemRevisionId"),
]


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_BITS)


def approx_monthly_reach(snapshot: Snapshot) -> DataFrame:
    """Estimate the distinct revisions and challenges in use each month, and the cumulative distinct revisions.

    The cumulative count merges the monthly sketches, so its window holds only one small row per calendar month.
    """
    cumulative_window = Window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        snapshot["challenge_item"]
        .filter("createdAt IS NOT NULL")
        .groupBy(month_start("createdAt").alias("month"))
        .agg(
            count("*").alias("n_placements"),
            _distinct_sketch("itemRevisionId").alias("revision_sketch"),
            _distinct_sketch("challengeId").alias("challenge_sketch"),
        )
        .select(
            "month",
            "n_placements",
            hll_sketch_estimate("revision_sketch").alias("revisions"),
            hll_sketch_estimate("challenge_sketch").alias("challenges"),
            hll_sketch_estimate(
                hll_union_agg("revision_sketch").over(cumulative_window)
            ).alias("revisions_to_date"),
        )
    )


def approx_record_sizes(
    snapshot: Snapshot,
    rules: ExportRules = DEFAULT_RULES,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Estimate percentiles of document bytes in qualified owners' records, by source, with a rank error below 0.1%."""
    revision_sizes = revisions(snapshot).selectExpr(
        "item_id",
        "draft_of",
        "bigint(zeroifnull(octet_length(item_doc))) + zeroifnull(octet_length(explanation_doc)) AS size",
    )
    return (
        join_records(
            snapshot,
            cohort_containers(snapshot, qualified_owner_ids(snapshot, rules)),
            revision_sizes,
        )
        .groupBy("source")
        .agg(
            percentile_approx(
                "size", [percentile / 100 for percentile in percentiles], 2000
            ).alias("sizes"),
            count("*").alias("n_records"),
            F.max("size").alias("max_bytes"),
        )
        .select(
            "source",
            inline(arrays_zip(lit(list(percentiles)), "sizes")).alias(
                "percentile", "size_bytes"
            ),
            "n_records",
            "max_bytes",
        )
    )


def approx_hot_keys(snapshot: Snapshot, min_share: float = 0.01) -> DataFrame:
    """Find the join keys that account for at least ``min_share`` of their table's rows, in one pass per column.

    A frequent-items sketch avoids shuffling the keys. Its error is well under a quarter of ``min_share``, so
    a cutoff at three quarters reports every such key and none below half of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(40 / min_share)

    def estimate_top_keys(table: str, column: str) -> DataFrame:
        return snapshot[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"approx_top_k(string({column}), {top_k}, {max_tracked}) FILTER (WHERE {column} IS NOT NULL) AS top",
            "count(*) AS table_rows",
        )

    return (
        union_all(estimate_top_keys(table, column) for table, column in SHUFFLE_KEYS)
        .selectExpr(
            "table_name",
            "column_name",
            "inline(top) AS (key_value, est_rows)",
            "table_rows",
        )
        .filter(col("est_rows") >= col("table_rows") * (0.75 * min_share))
    )
