"""Per-owner content counts, and the threshold filter that qualifies owners for export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from quizcrate.functions.bundle_json import nest_profile
from quizcrate.functions.scalars import is_after, render_kind, sum_where
from quizcrate.operators.groups import with_running_totals
from quizcrate.operators.joins import skew_join
from quizcrate.plans.entries import entry_counts, owner_ids, owners
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import create_literal_table
from quizcrate.sources.snapshot import Snapshot

# Maps each profile count column to the SQL predicate for the entries that it counts.
COUNT_CONDITIONS = {
    "all_items": "true",
    "pool_items": "source = 'pool'",
    "challenge_items": "source = 'challenge'",
    "assessment_items": "kind = 'assessment'",
    "live_items": "kind = 'live'",
    "video_items": "kind = 'video'",
    "recent_items": "recent",
}
PROFILE_COLUMNS = ["user_id", "username", "email", "google_email", *COUNT_CONDITIONS]


def aggregate_profile_counts(entry_counts_df: DataFrame) -> DataFrame:
    """Aggregate ``(user_id, source, kind, recent, n)`` rows into profile counts. Supports streaming DataFrames."""
    sums = [
        expr(f"sum(if({condition}, n, 0)) AS {name}")
        for name, condition in COUNT_CONDITIONS.items()
    ]
    return entry_counts_df.groupBy("user_id").agg(*sums)


def content_counts(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES, source: str | None = None
) -> DataFrame:
    """Return profile counts for every ``ownerId`` that has entries, whether or not the account exists."""
    return aggregate_profile_counts(
        entry_counts(
            snapshot, source, recent=is_after("created_at", rules.recent_after)
        )
    )


def filter_above_threshold(
    counts: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    return counts.filter(col("all_items") > rules.more_than)


def qualified_owner_ids(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``ownerId`` values above the entry threshold. Sufficient for plans that join accounts downstream."""
    totals = (
        entry_counts(snapshot).groupBy("user_id").agg(F.sum("n").alias("all_items"))
    )
    return filter_above_threshold(totals, rules).select("user_id")


def profiles_from_counts(
    counts: DataFrame, accounts: DataFrame, rules: ExportRules
) -> DataFrame:
    return (
        filter_above_threshold(counts, rules)
        .join(accounts, "user_id")
        .select(*PROFILE_COLUMNS)
    )


def owner_profiles(snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per qualified owner, with account details, counts by kind of content, and recent activity.

    ``challenge_items`` includes unrecognized render types, so it can exceed the sum of the three kinds. Recent
    activity does not affect which owners qualify.
    """
    return profiles_from_counts(
        content_counts(snapshot, rules), owners(snapshot), rules
    )


def nested_profiles(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """``owner_profiles`` in the shape of ``metadata.json``."""
    return (
        owner_profiles(snapshot, rules)
        .select(nest_profile().alias("profile"))
        .select("profile.*")
    )


def active_below_threshold(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ids of owners who were recently active but have too few entries to be exported."""
    counts = content_counts(snapshot, rules)
    return counts.filter(
        (col("all_items") <= rules.more_than) & (col("recent_items") > 0)
    ).select("user_id")


def owners_by_total(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Rank qualified owners by total entry count, descending."""
    totals = owner_profiles(snapshot, rules).select("user_id", "username", "all_items")
    return with_running_totals(totals, [desc("all_items"), "user_id"], position=lit(1))


def recent_counts(snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Count recent entries by source for every owner who has any, qualified or not."""
    counts = content_counts(
        snapshot.with_members_where(is_after("createdAt", rules.recent_after)), rules
    )
    known_owner_counts = counts.join(owner_ids(snapshot), "user_id")
    return known_owner_counts.select(
        "user_id", "pool_items", "challenge_items", "recent_items"
    )


def owners_by_recent(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Rank recently active owners by recent entry count, ascending."""
    return with_running_totals(
        recent_counts(snapshot, rules), ["recent_items", "user_id"], position=lit(1)
    )


def challenge_counts_by_type(snapshot: Snapshot) -> DataFrame:
    """Count placements per ``ownerId`` and raw render type, with the profile bucket that the type maps to."""
    placement_counts = (
        snapshot["challenge_item"].groupBy(col("challengeId").alias("id")).count()
    )
    challenges = snapshot["challenge"].selectExpr(
        "id", "ownerId AS user_id", "renderType AS render_type"
    )
    return (
        skew_join(challenges, placement_counts, "id")
        .groupBy("user_id", "render_type")
        .agg(F.sum("count").alias("n_placements"))
        .select(
            "user_id",
            "render_type",
            render_kind("render_type").alias("bucket"),
            "n_placements",
        )
    )


def threshold_sweep(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES, max_threshold: int = 100
) -> DataFrame:
    """Count qualifying owners and items, and excluded items and active owners, for thresholds 0 to ``max_threshold``.

    Owners are first aggregated into a histogram of entry counts, so the sweep itself has a small, bounded input.
    """
    histogram = (
        content_counts(snapshot, rules)
        .join(owner_ids(snapshot), "user_id")
        .groupBy(least("all_items", lit(max_threshold + 1)).alias("size"))
        .agg(count("*"), F.sum("all_items"), count_if(col("recent_items") > 0))
    )
    # The placeholder row ensures that every threshold appears even when there are no owners.
    placeholder = create_literal_table(
        snapshot.spark,
        [(0, 0, 0, 0)],
        "size long, owners long, items long, active long",
    )
    is_qualified = col("size") > col("threshold")
    return (
        placeholder.union(histogram)
        .withColumn("threshold", explode(sequence(lit(0), lit(max_threshold))))
        .groupBy("threshold")
        .agg(
            sum_where(is_qualified, "owners").alias("n_owners"),
            sum_where(is_qualified, "items").alias("n_items"),
            sum_where(~is_qualified, "items").alias("n_items_left"),
            sum_where(~is_qualified, "active").alias("n_active_left"),
        )
    )
