"""Tag names per revision and per pool, and tag usage statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, countDistinct, size

from quizcrate.functions.scalars import zero_if_null
from quizcrate.operators.groups import collect_sorted_lists
from quizcrate.operators.joins import skew_join
from quizcrate.operators.pairs import find_frequent_pairs
from quizcrate.runtime import checkpoint
from quizcrate.sources.snapshot import Snapshot


def _revision_ids(snapshot: Snapshot) -> DataFrame:
    return snapshot["item_revision"].selectExpr("id AS revision_id")


def _tag_mappings(snapshot: Snapshot) -> DataFrame:
    return snapshot["item_tag_mapping"].selectExpr(
        "itemRevisionId AS revision_id", "itemTagId AS tag_id"
    )


def _tag_definitions(snapshot: Snapshot) -> DataFrame:
    return snapshot["item_tag"].selectExpr(
        "id AS tag_id", "normalizedName AS tag", "poolId AS pool_id"
    )


def _mapped_tag_names(snapshot: Snapshot) -> DataFrame:
    return skew_join(
        _tag_mappings(snapshot), _tag_definitions(snapshot), "tag_id"
    ).select("revision_id", "tag")


def join_revision_tags(snapshot: Snapshot) -> DataFrame:
    """Join revisions to tags through the mapping table, returning ``(revision_id, tag)`` without deduplicating."""
    return skew_join(
        _mapped_tag_names(snapshot), _revision_ids(snapshot), "revision_id"
    )


def revision_labels(snapshot: Snapshot) -> DataFrame:
    """Return the distinct non-null tag names of each revision, as ``(revision_id, tag)``."""
    named_tags = _mapped_tag_names(snapshot).dropna()
    return skew_join(
        named_tags, _revision_ids(snapshot).distinct(), "revision_id", "left_semi"
    ).distinct()


def _with_tag_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tags", size("tags").cast("long"))


def revision_tags(snapshot: Snapshot) -> DataFrame:
    """Collect each tagged revision's sorted tag names, one per joined row, preserving duplicates and nulls."""
    return _with_tag_count(
        collect_sorted_lists(
            _mapped_tag_names(snapshot),
            _revision_ids(snapshot),
            "revision_id",
            "tag",
            "tags",
        )
    )


def pool_tags(snapshot: Snapshot) -> DataFrame:
    """Collect the sorted tag names defined in each pool, preserving duplicates and nulls."""
    pools = snapshot["pool"].selectExpr("id AS pool_id")
    return _with_tag_count(
        collect_sorted_lists(
            _tag_definitions(snapshot), pools, "pool_id", "tag", "tags"
        )
    )


def pool_tags_preview(snapshot: Snapshot, limit: int = 10) -> DataFrame:
    """Return ``pool_tags`` for the tagged pools with the lowest ids. Only those pools' tags are aggregated."""
    tagged_pools = snapshot["item_tag"].select("poolId").distinct()
    existing_pools = tagged_pools.join(
        snapshot["pool"].selectExpr("id AS poolId").distinct(), "poolId"
    )
    preview_pools = broadcast(existing_pools.orderBy("poolId").limit(limit))
    return pool_tags(
        snapshot.with_tables(
            item_tag=snapshot["item_tag"].join(preview_pools, "poolId")
        )
    ).drop("n_tags")


def tag_usage(snapshot: Snapshot) -> DataFrame:
    """For each tag name, count the ids and pools that define it, the revisions that use it, and its unused ids."""
    named_tags = _tag_definitions(snapshot).filter("tag IS NOT NULL")
    definition_counts = named_tags.groupBy("tag").agg(
        countDistinct("tag_id").alias("n_tag_ids"),
        countDistinct("pool_id").alias("n_pools"),
    )
    valid_mappings = skew_join(
        _tag_mappings(snapshot),
        _revision_ids(snapshot).distinct(),
        "revision_id",
        "left_semi",
    )
    usage_counts = (
        skew_join(
            valid_mappings, named_tags.select("tag_id", "tag").distinct(), "tag_id"
        )
        .groupBy("tag")
        .agg(
            countDistinct("revision_id").alias("n_revisions"),
            countDistinct("tag_id").alias("n_used_ids"),
        )
    )
    return definition_counts.join(usage_counts, "tag", "left").select(
        *definition_counts.columns,
        zero_if_null("n_revisions").alias("n_revisions"),
        (col("n_tag_ids") - zero_if_null("n_used_ids")).alias("n_unused_ids"),
    )


def tag_pairs(snapshot: Snapshot) -> DataFrame:
    """Return pairs of tag names that co-occur on at least two revisions, with their lift."""
    labels = checkpoint(revision_labels(snapshot))
    n_tagged_revisions = labels.select("revision_id").distinct().count()
    pairs = find_frequent_pairs(labels).toDF("tag_a", "tag_b", "n_both", "n_a", "n_b")
    lift = (
        col("n_both")
        * float(n_tagged_revisions)
        / (col("n_a").cast("double") * col("n_b"))
    )
    return pairs.withColumn("lift", lift)
