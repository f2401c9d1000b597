"""Erase owners and their content, retaining the questions, tags and images that others still reference."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, every, explode, expr, lit

from quizcrate.functions.links import extract_image_names, concat_search_text
from quizcrate.functions.scalars import ColumnLike, as_column
from quizcrate.operators.joins import skew_join, union_all
from quizcrate.plans.entries import filter_known_owners
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import Materializer, run_concurrently, scratch_tables
from quizcrate.sinks.runs import Run
from quizcrate.sources.snapshot import COLUMNS, Snapshot, table_folder
from quizcrate.storage import Location

_REPORTED_KEYS = {table: columns[0] for table, columns in COLUMNS.items()} | {
    "asset": "asset_name"
}


def erase_owners(
    snapshot: Snapshot,
    assets: DataFrame,
    owners: DataFrame,
    output: Location,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write a new snapshot and ``asset.parquet``, excluding the owners whose ``user_id`` is in ``owners``.

    Duplicate, null and unknown ids are ignored, and the input is not modified. An id is *fully removed* if it had
    rows and all are removed. Deletion starts with the owners' accounts, pools and challenges, and cascades to:

    * items and placements of fully removed containers;
    * revisions reachable only through removed items and placements, and their tag mappings;
    * tags of fully removed pools, unless a remaining mapping references them;
    * images referenced only by removed rows.

    Tables that the export does not use are omitted, since their row ownership is unknown. Publishes and returns
    ``erased``: ``(table_name, key_value, n_removed, n_left)`` for each first-column value with removed rows.
    """
    snapshot.check()
    spark, run = snapshot.spark, Run.begin(output)
    with scratch_tables(spark) as checkpoint:
        owner_ids = checkpoint(
            filter_known_owners(owners.select("user_id").distinct(), snapshot)
        )
        marked = _cascade_deletes(snapshot, owner_ids, checkpoint)
        image_refs = union_all(
            _extract_image_references(df, rules) for df in marked.values()
        )
        marked["asset"] = checkpoint(
            _flag_matching_rows(
                assets, "asset_name", _get_fully_removed_keys(image_refs, "asset_name")
            )
        )
        run_concurrently(
            spark,
            *[
                partial(_write_remaining, run, table, df)
                for table, df in marked.items()
            ],
        )
        return run.publish("erased", _count_removed_rows(marked))


def _cascade_deletes(
    snapshot: Snapshot, owner_ids: DataFrame, checkpoint: Materializer
) -> dict[str, DataFrame]:
    """Materialize each table with ``_removed``, computed from keys alone so documents are shuffled at most once."""
    marked: dict[str, DataFrame] = {}

    def checkpoint_tables(**tables: DataFrame) -> None:
        marked.update(
            zip(
                tables,
                run_concurrently(
                    snapshot.spark, *[partial(checkpoint, df) for df in tables.values()]
                ),
            )
        )

    checkpoint_tables(
        app_user=_flag_matching_rows(snapshot["app_user"], "id", owner_ids),
        pool=_flag_matching_rows(snapshot["pool"], "ownerId", owner_ids),
        challenge=_flag_matching_rows(snapshot["challenge"], "ownerId", owner_ids),
    )
    checkpoint_tables(
        item=_flag_matching_rows(
            snapshot["item"], "poolId", _get_fully_removed_keys(marked["pool"])
        ),
        challenge_item=_flag_matching_rows(
            snapshot["challenge_item"],
            "challengeId",
            _get_fully_removed_keys(marked["challenge"]),
        ),
    )
    # Rows that share an id are one revision. A row with a null id is reachable only through its item.
    revision_key = expr("coalesce('id:' || id, 'draft:' || draftItemId)")
    items = (
        marked["item"]
        .groupBy(col("id").alias("draftItemId"))
        .agg(every("_removed").alias("_removed"))
    )
    draft_refs = skew_join(snapshot["item_revision"], items, "draftItemId").select(
        revision_key.alias("id"), "_removed"
    )
    placement_refs = marked["challenge_item"].selectExpr(
        "'id:' || itemRevisionId AS id", "_removed"
    )
    checkpoint_tables(
        item_revision=_flag_matching_rows(
            snapshot["item_revision"],
            revision_key,
            _get_fully_removed_keys(draft_refs.union(placement_refs)),
        )
    )
    checkpoint_tables(
        item_tag_mapping=_flag_matching_rows(
            snapshot["item_tag_mapping"],
            "itemRevisionId",
            _get_fully_removed_keys(marked["item_revision"]),
        )
    )

    used_tag_ids = (
        marked["item_tag_mapping"].filter("NOT _removed").select("itemTagId").distinct()
    )
    tags = _flag_matching_rows(
        _flag_matching_rows(
            snapshot["item_tag"], "poolId", _get_fully_removed_keys(marked["pool"])
        ),
        "id",
        used_tag_ids,
        "_in_use",
    )
    checkpoint_tables(
        item_tag=tags.withColumn("_removed", expr("_removed AND NOT _in_use")).drop(
            "_in_use"
        )
    )
    return marked


def _flag_matching_rows(
    df: DataFrame,
    join_key: ColumnLike,
    distinct_keys: DataFrame,
    flag_col: str = "_removed",
) -> DataFrame:
    lookup = distinct_keys.toDF("_key").withColumn(flag_col, lit(True))
    return (
        skew_join(df.withColumn("_key", as_column(join_key)), lookup, "_key", "left")
        .drop("_key")
        .fillna({flag_col: False})
    )


def _get_fully_removed_keys(marked: DataFrame, key: str = "id") -> DataFrame:
    return (
        marked.groupBy(key)
        .agg(every("_removed").alias("gone"))
        .filter("gone")
        .select(key)
    )


def _extract_image_references(marked: DataFrame, rules: ExportRules) -> DataFrame:
    text = concat_search_text(
        *[name for name, data_type in marked.dtypes if data_type == "string"]
    )
    asset_names = explode(extract_image_names(text, rules.link_prefix)).alias(
        "asset_name"
    )
    return marked.filter(text.contains(rules.link_prefix)).select(
        asset_names, "_removed"
    )


def _write_remaining(run: Run, table: str, marked: DataFrame) -> None:
    folder = "asset.parquet" if table == "asset" else table_folder(table)
    run.publish(folder, marked.filter("NOT _removed").drop("_removed"))


def _count_removed_rows(marked: dict[str, DataFrame]) -> DataFrame:
    removal_flags = union_all(
        marked[table].selectExpr(
            f"'{table}' AS table_name", f"string({key}) AS key_value", "_removed"
        )
        for table, key in _REPORTED_KEYS.items()
    )
    counts = expr("count_if(_removed) AS n_removed"), expr(
        "count_if(NOT _removed) AS n_left"
    )
    return (
        removal_flags.groupBy("table_name", "key_value")
        .agg(*counts)
        .filter("n_removed > 0")
    )
