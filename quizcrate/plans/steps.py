"""Named queries that expose the export's intermediate tables, for debugging unexpected counts or records.

Each reads a directory of ``<table>.parquet`` files and reuses the export's transformations. Some return more than
the export needs: counts for owners who do not qualify, and checksums of resolved images.
"""

from pyspark.sql import DataFrame, SparkSession

from quizcrate.functions.bundle_json import RECORD_FIELDS, record_json
from quizcrate.functions.scalars import is_after
from quizcrate.operators.joins import skew_join
from quizcrate.plans import assets, entries, links, profiles, records, tags
from quizcrate.rules import DEFAULT_RULES
from quizcrate.sources.images import read_assets
from quizcrate.sources.snapshot import Snapshot, read_tables

# From tables to profiles


def unique_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts by id, returning the retained details and the source row count for each id."""
    return entries.owners(read_tables(spark, data_dir))


def join_container_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every item and placement to the owner of its pool or challenge."""
    snapshot = read_tables(spark, data_dir)
    joined = entries.entries(snapshot, entries.containers(snapshot))
    return joined.select("user_id", "source", "container_id", "member_id", "created_at")


def filter_created_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and placements created after the recency cutoff."""
    is_recent = is_after("createdAt", DEFAULT_RULES.recent_after)
    return entries.members(read_tables(spark, data_dir).with_members_where(is_recent))


def bucket_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each challenge row's placement count and the profile bucket it contributes to."""
    counts = entries.entry_counts(read_tables(spark, data_dir), source="challenge")
    return counts.selectExpr(
        "container_id AS challenge_id", "user_id", "kind AS bucket", "n AS n_placements"
    )


def pool_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pool items per ``ownerId``, including unknown owners."""
    return profiles.content_counts(read_tables(spark, data_dir), source="pool").select(
        "user_id", "pool_items"
    )


def challenge_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot placement counts per ``ownerId``, known or not, into three buckets and a total that covers all types."""
    counts = profiles.content_counts(read_tables(spark, data_dir), source="challenge")
    return counts.select(
        "user_id", "assessment_items", "live_items", "video_items", "challenge_items"
    )


def recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent items and placements for each owner who has any."""
    return profiles.recent_counts(read_tables(spark, data_dir))


def attach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join owners to their counts, which are null for owners with no content."""
    snapshot = read_tables(spark, data_dir)
    return entries.owner_ids(snapshot).join(
        profiles.content_counts(snapshot), "user_id", "left"
    )


def zero_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every owner's profile counts with nulls filled with 0, before the threshold is applied."""
    return attach_counts(spark, data_dir).fillna(0, list(profiles.COUNT_CONDITIONS))


def null_safe_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every owner's pool, challenge and total item counts. The threshold applies to the total."""
    return zero_fill_counts(spark, data_dir).select(
        "user_id", "pool_items", "challenge_items", "all_items"
    )


def filter_min_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals of owners above the threshold."""
    return profiles.filter_above_threshold(null_safe_total(spark, data_dir))


def attach_recent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualified owner's total and recent counts. The recent count is 0 for inactive owners."""
    return profiles.owner_profiles(read_tables(spark, data_dir)).select(
        "user_id", "all_items", "recent_items"
    )


def project_owner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept owners' profiles nested as in ``metadata.json``."""
    return profiles.nested_profiles(read_tables(spark, data_dir))


# From profiles to records


def _qualified_owner_records(snapshot: Snapshot) -> DataFrame:
    return records.records(snapshot, profiles.qualified_owner_ids(snapshot))


def filter_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pools and challenges of qualified owners, once per account row."""
    snapshot = read_tables(spark, data_dir)
    containers_df = records.cohort_containers(
        snapshot, profiles.qualified_owner_ids(snapshot)
    )
    return containers_df.select("user_id", "source", "container_id", "context")


def join_tag_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag assigned to a revision, with the tag name."""
    return tags.join_revision_tags(read_tables(spark, data_dir))


def attach_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision row with its tags, which are null for untagged revisions."""
    return records.tagged_revisions(read_tables(spark, data_dir)).select(
        "item_id", "item_title", "tags"
    )


def union_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, context and creation time of each qualified owner's records."""
    return _qualified_owner_records(read_tables(spark, data_dir)).select(
        "user_id", "source", "context", "item_id", "created_at"
    )


def challenge_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for revisions placed in qualified owners' challenges."""
    return (
        _qualified_owner_records(read_tables(spark, data_dir))
        .filter("source = 'challenge'")
        .select(*RECORD_FIELDS)
    )


def pool_draft_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for drafts of the items in qualified owners' pools."""
    return (
        _qualified_owner_records(read_tables(spark, data_dir))
        .filter("source = 'pool'")
        .select(*RECORD_FIELDS)
    )


def project_item_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all owners' records with the ``items.json`` field names, ignoring the export threshold."""
    return records.records(read_tables(spark, data_dir)).select(*RECORD_FIELDS)


def item_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each qualified owner's records to the JSON written to ``items.json``."""
    return _qualified_owner_records(read_tables(spark, data_dir)).select(
        "user_id", "item_id", record_json().alias("json")
    )


# From records to images


def explode_asset_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per image link occurrence in qualified owners' records."""
    snapshot = read_tables(spark, data_dir)
    return assets.record_links(snapshot, profiles.qualified_owner_ids(snapshot))


def asset_name_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct image link in the question bank to the file name used as its lookup key."""
    return (
        links.extract_asset_urls(read_tables(spark, data_dir))
        .select("url", "asset_name")
        .distinct()
    )


def distinct_owner_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct image names referenced by each qualified owner."""
    snapshot = read_tables(spark, data_dir)
    return assets.linked_asset_names(
        snapshot, profiles.qualified_owner_ids(snapshot)
    ).select("user_id", "asset_name")


def resolve_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve qualified owners' image names to stored images, with their size and SHA-256."""
    stored_assets = read_assets(spark, data_dir).filter("content IS NOT NULL")
    resolved = skew_join(
        distinct_owner_assets(spark, data_dir),
        assets.compute_checksums(stored_assets),
        "asset_name",
    )
    return resolved.select("user_id", "asset_name", "n_bytes", "sha256")
