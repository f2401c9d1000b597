"""Audit the image store and reconcile it with the links in the owners' records.

``assets`` is always a table of ``(asset_name, content)`` with one row per file; null content marks a file
that could not be read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, lower

from quizcrate.functions.accounts import format_path
from quizcrate.functions.images import (
    detect_format,
    get_extension,
    extension_matches_format,
    stem,
)
from quizcrate.functions.links import extract_image_names, concat_search_text
from quizcrate.layout import ARCHIVE_PATH, IMAGE_FOLDER
from quizcrate.operators.joins import skew_join, union_all
from quizcrate.plans.contents import build_record_metadata, with_asset_metadata
from quizcrate.plans.delivery import exported_owners
from quizcrate.plans.profiles import qualified_owner_ids
from quizcrate.plans.records import Cohort
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import checkpoint
from quizcrate.sources.images import ImageFolder
from quizcrate.sources.snapshot import Snapshot

# All snapshot columns that contain user-entered text, by table.
_FREE_TEXT_COLUMNS = {
    "pool": ["title"],
    "challenge": ["title"],
    "item_revision": ["title", "itemDoc", "explanationDoc"],
    "item_tag": ["normalizedName"],
}


def _links_per_record(
    snapshot: Snapshot, cohort: Cohort, rules: ExportRules
) -> DataFrame:
    """Return ``(user_id, item_id, links)``. Few tags contain a link, so the rest are filtered out at the scan."""
    tags_with_links = snapshot["item_tag"].filter(
        col("normalizedName").contains(rules.link_prefix)
    )
    metadata = build_record_metadata(
        snapshot.with_tables(item_tag=tags_with_links), cohort, rules
    )
    return metadata.select("user_id", "item_id", "links")


def record_links(
    snapshot: Snapshot, cohort: Cohort, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``(user_id, item_id, asset_name)`` for every image link in any field or tag of the cohort's records."""
    return _links_per_record(snapshot, cohort, rules).selectExpr(
        "user_id", "item_id", "explode(links) AS asset_name"
    )


def linked_asset_names(
    snapshot: Snapshot, cohort: Cohort, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``(user_id, asset_name, n_links)`` for each image name that an owner's records link to."""
    links = record_links(snapshot, cohort, rules)
    return links.groupBy("user_id", "asset_name").agg(count("*").alias("n_links"))


def owner_asset_refs(
    snapshot: Snapshot, assets: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the images that each qualified owner links to, and whether they are available in the store."""
    asset_refs = linked_asset_names(
        snapshot, qualified_owner_ids(snapshot, rules), rules
    )
    return with_asset_metadata(asset_refs, assets).select(
        "user_id", "asset_name", "n_links", "stored", "n_bytes"
    )


def fetch_linked_assets(
    snapshot: Snapshot, folder: ImageFolder, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Read only the files that qualified owners link to, returning their owner count, status, size and checksum."""
    asset_refs = linked_asset_names(
        snapshot, qualified_owner_ids(snapshot, rules), rules
    )
    owner_counts = checkpoint(
        asset_refs.groupBy("asset_name").agg(count("*").alias("n_owners"))
    )
    fetched = folder.fetch(owner_counts).selectExpr(
        "asset_name",
        "status",
        "bigint(octet_length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )
    return owner_counts.join(fetched, "asset_name")


def missing_reason() -> Column:
    """Classify a missing image as ``unreadable`` or ``absent``, using the columns from ``with_asset_metadata``."""
    return expr("if(listed, 'unreadable', 'absent') AS reason")


def missing_assets(
    snapshot: Snapshot, assets: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return each qualified owner's linked images that are absent or unreadable, with an example item id."""
    asset_refs = (
        _links_per_record(snapshot, qualified_owner_ids(snapshot, rules), rules)
        .selectExpr(
            "user_id", "item_id", "explode(array_distinct(links)) AS asset_name"
        )
        .groupBy("user_id", "asset_name")
        .agg(count("*").alias("n_records"), F.min("item_id").alias("first_item_id"))
    )
    missing = with_asset_metadata(asset_refs, assets).filter("NOT stored")
    return missing.select(
        "user_id", "asset_name", missing_reason(), "n_records", "first_item_id"
    )


def _count_owners_per_asset(
    snapshot: Snapshot, assets: DataFrame, cohort: Cohort, rules: ExportRules
) -> DataFrame:
    owner_counts = (
        linked_asset_names(snapshot, cohort, rules)
        .groupBy("asset_name")
        .agg(count("*").alias("n_owners"))
    )
    return with_asset_metadata(owner_counts, assets)


def asset_fanout(
    snapshot: Snapshot, assets: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the number of bundles each stored image is copied into, and the total size of those copies."""
    exported_assets = _count_owners_per_asset(
        snapshot, assets, exported_owners(snapshot, rules), rules
    ).filter("stored")
    return exported_assets.selectExpr(
        "asset_name", "n_owners", "n_bytes", "n_owners * n_bytes AS copied_bytes"
    )


def missing_asset_candidates(
    snapshot: Snapshot, assets: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Match each missing image to a stored file whose name differs only in case or extension, if one exists."""
    missing = _count_owners_per_asset(
        snapshot, assets, qualified_owner_ids(snapshot, rules), rules
    ).filter("NOT stored")
    candidates = (
        assets.filter("content IS NOT NULL")
        .groupBy(stem("asset_name").alias("stem"))
        .agg(count("*").alias("n_candidates"), F.min("asset_name").alias("candidate"))
    )
    matched = skew_join(
        missing.withColumn("stem", stem("asset_name")), candidates, "stem", "left"
    )
    return matched.select("asset_name", "n_owners", "n_candidates", "candidate").fillna(
        {"n_candidates": 0}
    )


def unreferenced_assets(
    snapshot: Snapshot, assets: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return files that no qualified owner links to: ``outside_export`` if linked elsewhere, else ``unlinked``."""
    qualified_refs = (
        record_links(snapshot, qualified_owner_ids(snapshot, rules), rules)
        .select("asset_name")
        .distinct()
    )
    texts = union_all(
        snapshot[table].select(concat_search_text(*cols).alias("text"))
        for table, cols in _FREE_TEXT_COLUMNS.items()
    )
    all_refs = texts.select(
        explode(extract_image_names("text", rules.link_prefix)).alias("asset_name")
    ).distinct()
    return (
        assets.selectExpr("asset_name", "bigint(octet_length(content)) AS n_bytes")
        .join(qualified_refs, "asset_name", "left_anti")
        .join(
            all_refs.withColumn("link_state", lit("outside_export")),
            "asset_name",
            "left",
        )
        .fillna({"link_state": "unlinked"})
        .select("asset_name", "link_state", "n_bytes")
    )


def case_collisions(
    snapshot: Snapshot, assets: DataFrame, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Find archives, and images within one bundle, whose paths differ only in case.

    They are distinct in the export, but overwrite each other when copied or extracted on a case-insensitive
    file system, as on most desktops. ``n_colliding`` counts the colliding paths, including the row's own.
    """
    owners = exported_owners(snapshot, rules)
    archives = owners.select(
        "user_id",
        lit("").alias("scope"),
        format_path(ARCHIVE_PATH, "username").alias("path"),
    )
    images = with_asset_metadata(
        linked_asset_names(snapshot, owners, rules), assets
    ).filter("stored")
    paths = archives.union(
        images.selectExpr("user_id", "user_id", f"'{IMAGE_FOLDER}' || asset_name")
    )
    lowercased = checkpoint(paths.withColumn("folded", lower("path")))
    collisions = (
        lowercased.groupBy("scope", "folded")
        .agg(count("*").alias("n_colliding"))
        .filter("n_colliding > 1")
    )
    return skew_join(lowercased, collisions, ["scope", "folded"]).select(
        "user_id", "path", "n_colliding"
    )


def compute_checksums(assets: DataFrame) -> DataFrame:
    """Return ``(asset_name, n_bytes, sha256)`` for every file."""
    return assets.selectExpr(
        "asset_name",
        "bigint(octet_length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )


def duplicate_assets(assets: DataFrame) -> DataFrame:
    """Find non-empty files with identical content, along with the canonical name to keep when deduplicating.

    Files are compared by size and SHA-256, so the store is read once and no content is shuffled.
    """
    checksums = checkpoint(compute_checksums(assets).filter("n_bytes > 0"))
    duplicate_groups = (
        checksums.groupBy("sha256", "n_bytes")
        .agg(F.min("asset_name").alias("canonical_name"), count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    duplicates = skew_join(checksums, duplicate_groups, ["sha256", "n_bytes"])
    return duplicates.select("asset_name", "canonical_name", "n_copies", "n_bytes")


def asset_format_audit(assets: DataFrame) -> DataFrame:
    """Count files and bytes by extension and detected format, and flag whether the two match."""
    return (
        assets.groupBy(
            get_extension("asset_name").alias("extension"),
            detect_format("content").alias("detected"),
        )
        .agg(
            count("*").alias("n_files"),
            expr("zeroifnull(sum(octet_length(content))) AS n_bytes"),
        )
        .withColumn("agrees", extension_matches_format("extension", "detected"))
        .select("extension", "detected", "agrees", "n_files", "n_bytes")
    )
