"""Named queries that run the plans on a directory of ``<table>.parquet`` files with the default rules.

Queries that can be expressed in plain SQL have an equivalent in ``sql/<name>.sql``, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession

from quizcrate.plans import (
    activity,
    assets,
    audits,
    contents,
    delivery,
    estimates,
    links,
    profiles,
    records,
    sharing,
    tags,
)
from quizcrate.sources.images import read_assets
from quizcrate.sources.snapshot import read_tables


def owner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owners with more than 10 items, with counts by content type and recent activity."""
    return profiles.owner_profiles(read_tables(spark, data_dir))


def owners_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualified owners sorted by total item count, descending."""
    return profiles.owners_by_total(read_tables(spark, data_dir))


def owners_by_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recently active owners, qualified or not, sorted by recent item count, ascending."""
    return profiles.owners_by_recent(read_tables(spark, data_dir))


def challenge_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placements per owner and raw render type, including the types that profiles omit."""
    return profiles.challenge_counts_by_type(read_tables(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the owners and items that would be exported at each threshold from 0 to 100."""
    return profiles.threshold_sweep(read_tables(spark, data_dir))


def owner_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each qualified owner's questions from challenges and pools, with context and tags."""
    return records.owner_items(read_tables(spark, data_dir))


def requested_owner_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions of recently active owners who did not pass the export threshold."""
    snapshot = read_tables(spark, data_dir)
    return records.requested_owner_items(
        snapshot, profiles.active_below_threshold(snapshot)
    )


def owner_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most used tags in each qualified owner's bundle."""
    return records.owner_top_tags(read_tables(spark, data_dir))


def revision_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag names of every tagged revision."""
    return tags.revision_tags(read_tables(spark, data_dir))


def pool_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag names defined in each pool."""
    return tags.pool_tags(read_tables(spark, data_dir))


def pool_tags_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten pools and their tags, as a quick check of a new snapshot."""
    return tags.pool_tags_preview(read_tables(spark, data_dir))


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return definition and usage counts for each tag name."""
    return tags.tag_usage(read_tables(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tag names that co-occur on questions, as candidates for merging."""
    return tags.tag_pairs(read_tables(spark, data_dir))


def bundle_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each qualified owner's username is a safe bundle name, and return the paths if so."""
    return delivery.bundle_paths(read_tables(spark, data_dir))


def export_wave_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into ten waves of roughly equal volume, recently active owners first."""
    return delivery.export_wave_plan(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of small, medium and large bundles for manual review."""
    return delivery.review_sample(read_tables(spark, data_dir))


def bundle_size_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each bundle's uncompressed size without writing it."""
    return contents.bundle_size_forecast(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def owner_asset_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the images referenced by each qualified owner, joined to the image store."""
    return assets.owner_asset_refs(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def missing_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced images that are missing from the image store."""
    return assets.missing_assets(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def missing_asset_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each missing image to a stored file whose name differs only in case or extension."""
    return assets.missing_asset_candidates(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def unreferenced_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored files that no bundle references."""
    return assets.unreferenced_assets(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def asset_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bundles each image is copied into and the resulting storage cost."""
    return assets.asset_fanout(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def case_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives and images whose paths would collide on a case-insensitive file system."""
    return assets.case_collisions(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def duplicate_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate images uploaded under different names."""
    return assets.duplicate_assets(read_assets(spark, data_dir))


def asset_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the formats of stored files match their extensions."""
    return assets.asset_format_audit(read_assets(spark, data_dir))


def extract_asset_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every image link in the question bank, with its revision, field and position."""
    return links.extract_asset_urls(read_tables(spark, data_dir))


def rewrite_asset_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite links in revisions to point to the bundled images instead of the image host."""
    return links.rewrite_asset_links(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def missed_asset_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links to the image host that the export's strict pattern misses or truncates."""
    return links.missed_asset_links(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def external_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external hosts that questions link to."""
    return links.external_link_hosts(read_tables(spark, data_dir))


def snapshot_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each table for null, duplicate and conflicting keys."""
    return audits.snapshot_key_audit(read_tables(spark, data_dir))


def dangling_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each of the export's joins will drop or fan out."""
    return audits.dangling_key_audit(read_tables(spark, data_dir))


def document_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that are complete JSON, truncated, plain text or blank."""
    return audits.document_shape_audit(read_tables(spark, data_dir))


def count_record_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each qualified owner's item count with its record count."""
    return audits.count_record_gap(read_tables(spark, data_dir))


def unexported_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that are not exported to any archive, with the reason."""
    return audits.unexported_revisions(read_tables(spark, data_dir))


def orphaned_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pools and challenges that are dropped because their owner is missing."""
    return audits.orphaned_containers(read_tables(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate content creation by month and content type, with totals."""
    return activity.monthly_activity(read_tables(spark, data_dir))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's item count by month, showing when the owner first qualified."""
    return activity.profile_history(read_tables(spark, data_dir))


def borrowed_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which authors' questions are reused in other owners' challenges."""
    return sharing.borrowed_content(read_tables(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors by running PageRank on the question reuse graph."""
    return sharing.author_influence(read_tables(spark, data_dir))


def most_placed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 questions by number of challenges that use them."""
    return sharing.most_placed_revisions(read_tables(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same person, based on shared email addresses."""
    return sharing.linked_accounts(read_tables(spark, data_dir))


def image_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners so that no image is shared between groups."""
    return sharing.image_sharing_groups(
        read_tables(spark, data_dir), read_assets(spark, data_dir)
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of the questions and challenges in use."""
    return estimates.approx_monthly_reach(read_tables(spark, data_dir))


def approx_record_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size distribution of exported questions."""
    return estimates.approx_record_sizes(read_tables(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which owners, containers and questions have enough rows to skew the export."""
    return estimates.approx_hot_keys(read_tables(spark, data_dir))
