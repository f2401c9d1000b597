"""Content creation metrics over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, lead

from quizcrate.functions.scalars import month_label, month_start
from quizcrate.plans.entries import entry_counts, filter_known_owners
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.sources.snapshot import Snapshot


def _count_entries_by_owner_month(snapshot: Snapshot, *extra_keys: str) -> DataFrame:
    counts = entry_counts(snapshot, month=month_start("created_at"))
    return filter_known_owners(
        counts.groupBy("user_id", "month", *extra_keys).agg(F.sum("n").alias("n")),
        snapshot,
    )


def monthly_activity(snapshot: Snapshot) -> DataFrame:
    """Count entries and distinct owners by month and kind, with totals labelled ``all``."""
    return (
        _count_entries_by_owner_month(snapshot, "kind")
        .withColumn("month", month_label("month"))
        .cube("month", "kind")
        .agg(F.sum("n").alias("n_entries"), countDistinct("user_id").alias("n_owners"))
        .fillna("all", ["month", "kind"])
    )


def profile_history(
    snapshot: Snapshot, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Return each owner's cumulative count of dated entries and export eligibility, by month.

    The input has one row per owner and month, so each window partition is bounded by the number of months,
    regardless of how many entries the owner has.
    """
    owner_window = Window.partitionBy("user_id").orderBy("month")
    n_total = F.sum("n").over(owner_window)
    return (
        _count_entries_by_owner_month(snapshot)
        .filter("month IS NOT NULL")
        .select(
            "user_id",
            "month",
            col("n").alias("n_new"),
            n_total.alias("n_total"),
            (n_total > rules.more_than).alias("qualifies"),
            lead("month").over(owner_window).alias("valid_until"),
        )
    )
