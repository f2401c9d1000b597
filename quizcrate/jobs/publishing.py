"""Tables that other teams read: profiles, records and the mailing list."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, countDistinct, isnull, struct, when

from quizcrate.functions.scalars import month_label
from quizcrate.plans.delivery import delivery_list
from quizcrate.plans.profiles import PROFILE_COLUMNS, owner_profiles
from quizcrate.plans.records import records
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import (
    checkpoint,
    run_concurrently,
    staged_job_settings,
    widening_join_settings,
)
from quizcrate.sinks.runs import Run
from quizcrate.sinks.tables import UpsertTable
from quizcrate.sources.snapshot import Snapshot
from quizcrate.storage import Location


def upsert_owner_profiles(
    snapshot: Snapshot, location: Location, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the snapshot's profiles into the ``UpsertTable`` at ``location``. No rows are deleted.

    Only new and changed profiles are written, in one atomic commit. Returns the updated table with an
    ``action`` column: ``inserted``, ``updated`` or ``unchanged``.
    """
    profiles = owner_profiles(snapshot, rules)
    table = UpsertTable(snapshot.spark, location, profiles.schema, key="user_id")
    profile_struct = struct(*PROFILE_COLUMNS)
    existing = table.read().select("user_id", profile_struct.alias("before"))
    action = (
        when(isnull("before"), "inserted")
        .when(col("before") == profile_struct, "unchanged")
        .otherwise("updated")
    )

    def with_action(df: DataFrame) -> DataFrame:
        return df.join(existing, "user_id", "left").select(
            *PROFILE_COLUMNS, action.alias("action")
        )

    table.upsert(
        with_action(profiles).filter("action != 'unchanged'"), table.next_version()
    )
    return with_action(table.read())


def publish_record_table(
    snapshot: Snapshot, output: Location, from_month: str | None = None
) -> DataFrame:
    """Publish all owners' records as ``<output>/records``, partitioned by ``month``, and return the table.

    If ``from_month`` (``yyyy-MM``) is set, only partitions from that month onward are computed and overwritten.
    Earlier partitions and the ``unknown`` partition are left untouched.
    """
    if from_month:
        start_date = date.fromisoformat(f"{from_month}-01").isoformat()
        snapshot = snapshot.with_members_where(col("createdAt") >= start_date)
    records_df = records(snapshot).withColumn("month", month_label("created_at"))
    run = Run.begin(output)
    staging_dir = run.output / run.own("staged/records")
    table_dir = run.output / "records"
    # Each salted join task writes its output directly, one file per month, to avoid shuffling the record text.
    with staged_job_settings(snapshot.spark), widening_join_settings(snapshot.spark):
        records_df.sortWithinPartitions("month", "item_id").write.partitionBy(
            "month"
        ).parquet(staging_dir.uri)

    table_dir.make_dirs()
    months = {
        name.removeprefix("month=")
        for folder in (staging_dir, table_dir)
        for name, is_dir in folder.children()
        if is_dir
    }
    for month in sorted(months):
        if not from_month or (month != "unknown" and month >= from_month):
            run.release(f"records/month={month}")
    return snapshot.spark.read.schema(records_df.schema).parquet(table_dir.uri)


def record_table_summary(records_df: DataFrame) -> DataFrame:
    """Count records, distinct owners, distinct revisions and tagged records by month and source."""
    return records_df.groupBy("month", "source").agg(
        count("*").alias("n_records"),
        countDistinct("user_id").alias("n_owners"),
        countDistinct("item_id").alias("n_revisions"),
        count("tags").alias("n_tagged"),
    )


def publish_delivery_list(
    snapshot: Snapshot, output: Location, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Publish ``reachable_owners`` and ``unreachable_owners``, and return their union. No mail is sent."""
    owners = checkpoint(delivery_list(snapshot, rules))
    run = Run.begin(output)
    reachable, unreachable = run_concurrently(
        snapshot.spark,
        lambda: run.publish("reachable_owners", owners.filter("address IS NOT NULL")),
        lambda: run.publish("unreachable_owners", owners.filter("address IS NULL")),
    )
    return reachable.union(unreachable)
