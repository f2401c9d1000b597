"""Build records: the questions exported in an owner's bundle, each with its context and tags.

A placement joins to the revision it references, and a pool item joins to each of its drafts. Nothing is
deduplicated: a duplicate row in any table, including ``app_user``, fans out the records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from quizcrate.functions.bundle_json import RECORD_FIELDS
from quizcrate.operators.groups import top_per_group
from quizcrate.operators.joins import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_per_column,
    salted_join,
    skew_join,
)
from quizcrate.plans.entries import containers, entries, members
from quizcrate.plans.profiles import qualified_owner_ids
from quizcrate.plans.tags import revision_labels, revision_tags
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import checkpoint, materialize
from quizcrate.sources.snapshot import Snapshot

MEMBER_KEY = ["source", "member_id"]

# A single owner id, a DataFrame with a ``user_id`` column, or None for all owners.
Cohort = str | DataFrame | None


def cohort_containers(
    snapshot: Snapshot, cohort: Cohort = None, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the cohort's containers, once per account row. Duplicate, null and unknown cohort ids are ignored.

    ``extra_cols`` lists cohort columns to include in the result, and requires one cohort row per owner.
    """
    accounts = snapshot["app_user"].selectExpr("id AS user_id")
    if isinstance(cohort, DataFrame):
        accounts = accounts.join(
            cohort.select("user_id", *extra_cols),
            "user_id",
            "inner" if extra_cols else "left_semi",
        )
    elif cohort is not None:
        accounts = accounts.filter(col("user_id") == cohort)
    return skew_join(containers(snapshot), accounts, "user_id")


def revisions(snapshot: Snapshot) -> DataFrame:
    """Return all revision rows with columns renamed to record fields. Note that ``item_id`` is the revision id."""
    return snapshot["item_revision"].selectExpr(
        "id AS item_id",
        "draftItemId AS draft_of",
        "title AS item_title",
        "itemDoc AS item_doc",
        "explanationDoc AS explanation_doc",
    )


def with_tags(revisions_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add a ``tags`` column. Untagged revisions get null, never an empty array."""
    tags = revision_tags(snapshot).selectExpr("revision_id AS item_id", "tags")
    return revisions_df.join(tags, "item_id", "left")


def tagged_revisions(snapshot: Snapshot) -> DataFrame:
    return with_tags(revisions(snapshot), snapshot)


def key_by_member(revisions_df: DataFrame) -> DataFrame:
    """Emit each revision row once per non-null join key: its own id for challenges, its draft item id for pools."""
    key_expr = "stack(2, 'challenge', item_id, 'pool', draft_of) AS (source, member_id)"
    return revisions_df.selectExpr("*", key_expr).filter("member_id IS NOT NULL")


def join_by_member(
    snapshot: Snapshot, entries_df: DataFrame, keyed_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join entries to ``keyed_df`` on ``MEMBER_KEY``, salted because one stock question can be in a third of them."""
    hot_keys = find_hot_keys(members(snapshot), "member_id")
    return salted_join(entries_df, keyed_df, MEMBER_KEY, hot_keys, "container_id", how)


def join_records(
    snapshot: Snapshot,
    containers_df: DataFrame,
    revisions_df: DataFrame,
    hot_keys: Sequence[HotKeys] = (),
) -> DataFrame:
    """Join containers, members and revisions into one row per record, keeping all their columns.

    Transform ``containers_df`` or ``revisions_df`` before this join to avoid repeating the work per record.
    ``hot_keys`` optionally supplies precomputed hot container keys and hot member keys, in that order.
    """
    hot_containers, hot_members = hot_keys or find_hot_keys_per_column(
        members(snapshot), "container_id", "member_id"
    )
    entries_df = entries(snapshot, containers_df, hot_containers)
    return salted_join(
        entries_df, key_by_member(revisions_df), MEMBER_KEY, hot_members, "container_id"
    )


def records(snapshot: Snapshot, cohort: Cohort = None) -> DataFrame:
    """Return the cohort's records, each with the ``source`` and ``created_at`` of its entry."""
    joined = join_records(
        snapshot, cohort_containers(snapshot, cohort), tagged_revisions(snapshot)
    )
    return joined.select(*RECORD_FIELDS, "source", "created_at")


def requested_owner_items(snapshot: Snapshot, cohort: str | DataFrame) -> DataFrame:
    """Return the records for one owner or a DataFrame of ``user_id`` values, ignoring the export threshold.

    A request usually covers a small fraction of the question bank, so each step is materialized before the next
    is planned. With accurate size statistics, Spark uses it to filter the next large table without shuffling that table.
    """
    entries_df = materialize(
        entries(snapshot, materialize(cohort_containers(snapshot, cohort)))
    )
    hot_keys = find_hot_keys(entries_df, "member_id")
    untagged = materialize(
        salted_join(
            entries_df,
            key_by_member(revisions(snapshot)),
            MEMBER_KEY,
            hot_keys,
            "container_id",
        )
    )

    def filter_table(table: str, column: str) -> DataFrame:
        return skew_join(
            snapshot[table],
            untagged.selectExpr(f"item_id AS {column}").distinct(),
            column,
            "left_semi",
        )

    filtered_snapshot = snapshot.with_tables(
        item_revision=filter_table("item_revision", "id"),
        item_tag_mapping=filter_table("item_tag_mapping", "itemRevisionId"),
    )
    return with_tags(untagged, filtered_snapshot).select(*RECORD_FIELDS)


def owner_items(snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES) -> DataFrame:
    """Return the records of all qualified owners."""
    return records(snapshot, qualified_owner_ids(snapshot, rules)).select(
        *RECORD_FIELDS
    )


def owner_top_tags(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES, limit: int = 5
) -> DataFrame:
    """Return each qualified owner's most used tags, with the share of its distinct revisions that have each tag."""
    containers_df = cohort_containers(snapshot, qualified_owner_ids(snapshot, rules))
    owner_revisions = join_records(
        snapshot, containers_df, revisions(snapshot)
    ).selectExpr("user_id", "item_id AS revision_id")
    owner_revisions = checkpoint(owner_revisions.dropna().distinct())
    tag_counts = (
        skew_join(owner_revisions, revision_labels(snapshot), "revision_id")
        .groupBy("user_id", "tag")
        .agg(count("*").alias("n_revisions"))
    )
    return (
        top_per_group(tag_counts, "user_id", [desc("n_revisions"), "tag"], limit)
        .join(owner_revisions.groupBy("user_id").count(), "user_id")
        .selectExpr(
            "user_id", "tag", "n_revisions", "n_revisions / count AS share", "position"
        )
    )
