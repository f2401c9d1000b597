"""Relationships between owners: reused questions, shared email addresses and shared images."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    desc,
    expr,
    negate,
    sort_array,
    struct,
)

from quizcrate.functions.accounts import usable_address
from quizcrate.operators.graphs import group_by_shared_value, page_rank
from quizcrate.operators.groups import with_group_totals
from quizcrate.operators.joins import find_hot_keys, salted_join, skew_join
from quizcrate.plans.assets import linked_asset_names
from quizcrate.plans.contents import with_asset_metadata
from quizcrate.plans.entries import filter_known_owners, owner_ids
from quizcrate.plans.profiles import owner_profiles
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import checkpoint
from quizcrate.sources.snapshot import Snapshot


def _placements(snapshot: Snapshot) -> DataFrame:
    return snapshot["challenge_item"].selectExpr(
        "challengeId AS challenge_id", "itemRevisionId AS revision_id"
    )


def _with_owner(placements: DataFrame, challenges: DataFrame) -> DataFrame:
    return salted_join(
        placements,
        challenges,
        "challenge_id",
        find_hot_keys(placements, "challenge_id"),
        "revision_id",
    )


def _challenge_owners(snapshot: Snapshot) -> DataFrame:
    return (
        snapshot["challenge"]
        .selectExpr("id AS challenge_id", "ownerId AS user_id")
        .distinct()
    )


def _authors(snapshot: Snapshot) -> DataFrame:
    """Return distinct ``(revision_id, author_id)`` pairs. An author owns a pool in which the revision is a draft."""
    pools = filter_known_owners(
        snapshot["pool"].selectExpr("id AS poolId", "ownerId AS user_id"), snapshot
    )
    items = skew_join(
        snapshot["item"].selectExpr("id AS draftItemId", "poolId"),
        pools.distinct(),
        "poolId",
    )
    drafts = snapshot["item_revision"].selectExpr("id AS revision_id", "draftItemId")
    draft_authors = skew_join(
        drafts, items.select("draftItemId", "user_id").distinct(), "draftItemId"
    )
    return draft_authors.selectExpr("revision_id", "user_id AS author_id").distinct()


def borrowed_content(snapshot: Snapshot) -> DataFrame:
    """Count reused revisions and the challenges that use them per author and borrower, excluding self-reuse."""
    placements = _placements(snapshot)
    owner_placements = _with_owner(
        placements, filter_known_owners(_challenge_owners(snapshot), snapshot)
    )
    return (
        salted_join(
            owner_placements,
            _authors(snapshot),
            "revision_id",
            find_hot_keys(placements, "revision_id"),
            "challenge_id",
        )
        .filter("author_id != user_id")
        .groupBy("author_id", col("user_id").alias("borrower_id"))
        .agg(
            countDistinct("revision_id").alias("n_revisions"),
            countDistinct("challenge_id").alias("n_challenges"),
        )
    )


def author_influence(
    snapshot: Snapshot, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute owners' PageRank over borrower-to-author edges weighted by the number of reused revisions."""
    reuse_counts = borrowed_content(snapshot)
    edges = checkpoint(
        reuse_counts.selectExpr(
            "borrower_id AS source", "author_id AS target", "n_revisions AS weight"
        )
    )
    borrower_counts = edges.groupBy("target").count().toDF("user_id", "n_borrowers")
    scores = page_rank(edges, iterations, damping).toDF("user_id", "score")
    return scores.join(borrower_counts, "user_id", "left").fillna({"n_borrowers": 0})


def most_placed_revisions(snapshot: Snapshot, limit: int = 100) -> DataFrame:
    """Return the revisions placed in the most challenges, which will be duplicated across many bundles."""
    reuse_counts = (
        _with_owner(_placements(snapshot), _challenge_owners(snapshot))
        .groupBy("revision_id")
        .agg(
            countDistinct("challenge_id").alias("n_challenges"),
            countDistinct("user_id").alias("n_owners"),
        )
    )
    titles = (
        snapshot["item_revision"]
        .groupBy(col("id").alias("revision_id"))
        .agg(F.max("title").alias("title"))
    )
    top_n = (
        titles.join(reuse_counts, "revision_id")
        .orderBy(desc("n_challenges"), "revision_id")
        .limit(limit)
    )
    sorted_rows = sort_array(
        collect_list(struct(negate("n_challenges").alias("rank"), *top_n.columns))
    )
    return (
        top_n.agg(sorted_rows.alias("rows"))
        .selectExpr("posexplode(rows) AS (index, row)")
        .selectExpr(
            *[f"row.{column}" for column in top_n.columns], "index + 1 AS position"
        )
    )


def _with_group_id(owners: DataFrame, groups: DataFrame) -> DataFrame:
    return owners.join(groups, "user_id", "left").withColumn(
        "group_id", coalesce("group_id", "user_id")
    )


def linked_accounts(snapshot: Snapshot) -> DataFrame:
    """Assign every account to a connected component, linking accounts that share a usable email address."""
    addresses = (
        snapshot["app_user"]
        .selectExpr("id AS user_id", "explode(array(email, googleEmail)) AS address")
        .withColumn("address", usable_address("address"))
        .dropna()
    )
    grouped = _with_group_id(
        owner_ids(snapshot), group_by_shared_value(addresses, "user_id", "address")
    )
    with_sizes = with_group_totals(grouped, "group_id", count("*").alias("group_size"))
    return with_sizes.select("user_id", "group_id", "group_size")


def image_sharing_groups(
    snapshot: Snapshot, assets: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Group qualified owners into connected components by shared stored images, so each can be moved independently."""
    qualified_owners = checkpoint(owner_profiles(snapshot, rules).select("user_id"))
    owner_assets = with_asset_metadata(
        linked_asset_names(snapshot, qualified_owners, rules), assets
    ).filter("stored")
    owner_assets = checkpoint(owner_assets.select("user_id", "asset_name", "n_bytes"))
    # All owners that reference an image are in the same group, so attribute it to one to avoid double counting.
    asset_totals = (
        owner_assets.groupBy("asset_name", "n_bytes")
        .agg(F.min("user_id").alias("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("images"), F.sum("n_bytes").alias("bytes"))
    )
    groups = group_by_shared_value(owner_assets, "user_id", "asset_name")
    grouped = checkpoint(
        _with_group_id(qualified_owners.join(asset_totals, "user_id", "left"), groups)
    )
    return with_group_totals(
        grouped,
        "group_id",
        expr("count(*) AS group_size"),
        expr("zeroifnull(sum(images)) AS group_images"),
        expr("zeroifnull(sum(bytes)) AS group_bytes"),
    ).select("user_id", "group_id", "group_size", "group_images", "group_bytes")
