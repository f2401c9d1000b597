"""Base tables for owners and their content.

A *container* is a pool or a challenge. Its *members* are a pool's items or a challenge's placements. An
*entry* is a container row joined to a member row. Both sources are unioned into one table of
containers and one of members, so every plan joins them only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from quizcrate.functions.scalars import render_kind
from quizcrate.operators.joins import HotKeys, find_hot_keys, salted_join, skew_join
from quizcrate.sources.snapshot import Snapshot

CONTAINER_KEY = ["source", "container_id"]


def owners(snapshot: Snapshot) -> DataFrame:
    """Deduplicate accounts by id, adding ``user_rows``, the number of source rows with that id.

    Among duplicates, the row with the greatest (username, email, googleEmail) is kept.
    """
    return (
        snapshot["app_user"]
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            expr(
                "max(struct(username, email, googleEmail AS google_email)) AS details"
            ),
            expr("count(*) AS n"),
        )
        .selectExpr("id AS user_id", "details.*", "n AS user_rows")
    )


def owner_ids(snapshot: Snapshot) -> DataFrame:
    return snapshot["app_user"].selectExpr("id AS user_id").dropna().distinct()


def containers(snapshot: Snapshot) -> DataFrame:
    """Return ``(source, container_id, user_id, context, kind)`` for every pool row and challenge row."""
    common_columns = ["id AS container_id", "ownerId AS user_id", "title AS context"]
    pools = snapshot["pool"].selectExpr(
        "'pool' AS source", *common_columns, "'pool' AS kind"
    )
    challenges = snapshot["challenge"].withColumn("kind", render_kind("renderType"))
    return pools.unionByName(
        challenges.selectExpr("'challenge' AS source", *common_columns, "kind")
    )


def members(snapshot: Snapshot) -> DataFrame:
    """Return ``(source, container_id, member_id, created_at)`` for every item row and placement row.

    ``member_id`` is the join key to revisions: an item's own id, or the revision id that a placement references.
    """
    items = snapshot["item"].selectExpr("'pool'", "poolId", "id", "createdAt")
    placements = snapshot["challenge_item"].selectExpr(
        "'challenge'", "challengeId", "itemRevisionId", "createdAt"
    )
    return items.union(placements).toDF(
        "source", "container_id", "member_id", "created_at"
    )


def entries(
    snapshot: Snapshot, containers_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join the given containers to their members, returning one row per entry with the columns of both."""
    df = members(snapshot)
    return salted_join(
        df,
        containers_df,
        CONTAINER_KEY,
        hot_keys or find_hot_keys(df, "container_id"),
        "member_id",
    )


def entry_counts(
    snapshot: Snapshot, source: str | None = None, **group_exprs: Column
) -> DataFrame:
    """Return each container row with its entry count ``n``, further grouped by ``group_exprs`` on its members.

    Members are aggregated before the join, so the largest tables shuffle only a few rows per container. If
    ``source`` is given, the other source's tables are not scanned.
    """
    predicate = col("source") == source if source else lit(True)
    counts = (
        members(snapshot)
        .filter(predicate)
        .withColumns(group_exprs)
        .groupBy(*CONTAINER_KEY, *group_exprs)
        .count()
    )
    return (
        containers(snapshot)
        .filter(predicate)
        .join(counts.withColumnRenamed("count", "n"), CONTAINER_KEY)
    )


def filter_known_owners(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Keep the rows whose ``user_id`` matches an account. Duplicate accounts do not cause fan-out."""
    return skew_join(df, owner_ids(snapshot), "user_id", "left_semi")
