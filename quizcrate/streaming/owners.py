"""Streaming jobs that maintain per-owner tables from incoming items and placements."""

from abc import abstractmethod
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from quizcrate.functions.scalars import is_after
from quizcrate.operators.groups import top_per_group
from quizcrate.operators.joins import skew_join
from quizcrate.plans.entries import (
    CONTAINER_KEY,
    containers,
    members,
    filter_known_owners,
    owners,
)
from quizcrate.plans.profiles import (
    COUNT_CONDITIONS,
    profiles_from_counts,
    aggregate_profile_counts,
)
from quizcrate.runtime import Materializer, cached
from quizcrate.sinks.tables import AppendTable, UpsertTable
from quizcrate.streaming.base import StreamJob, for_each_batch


class OwnerProfileStream(StreamJob):
    """Incrementally maintains ``profiles`` to match ``owner_profiles`` over all data received so far.

    Counts are stored for every owner, so entries from before an owner qualified are not lost. Each batch is
    pre-aggregated by container before any join, which avoids skewed join keys.
    """

    @cached_property
    def _counts(self) -> UpsertTable:
        schema = ", ".join(
            ["user_id string", *[f"{name} long" for name in COUNT_CONDITIONS]]
        )
        return UpsertTable(self.spark, self.output / "counts", schema, key="user_id")

    @cached_property
    def profiles(self) -> UpsertTable:
        account_fields = (
            "user_id string, username string, email string, google_email string"
        )
        schema = ", ".join(
            [account_fields, *[f"{name} long" for name in COUNT_CONDITIONS]]
        )
        return UpsertTable(self.spark, self.output / "profiles", schema, key="user_id")

    def result(self) -> DataFrame:
        return self.profiles.read()

    def _writer(self, materialize: Materializer) -> DataStreamWriter:
        accounts = materialize(owners(self.snapshot))

        def process_batch(
            batch_df: DataFrame, batch_id: int, materialize_batch: Materializer
        ) -> None:
            counts = materialize_batch(
                batch_df.groupBy(*CONTAINER_KEY, "recent").agg(count("*").alias("n"))
            )
            deltas = materialize_batch(
                aggregate_profile_counts(
                    containers(self.snapshot).join(counts, CONTAINER_KEY)
                ).dropna()
            )
            self._counts.increase(deltas, batch_id)
            updated_counts = self._counts.read(only=deltas.select("user_id"))
            self.profiles.upsert(
                profiles_from_counts(updated_counts, accounts, self.rules), batch_id
            )

        is_recent = is_after("created_at", self.rules.recent_after)
        return for_each_batch(
            members(self._live).withColumn("recent", is_recent), process_batch
        )


class _OwnerTimelineStream(StreamJob):
    """Base class for jobs that merge each micro-batch of members into stored per-owner timeline summaries.

    A stateful operator would send all of a hot owner's new rows through one task. A batch plan can pre-aggregate
    them, and then update only the summaries of the owners in the batch.
    """

    @abstractmethod
    def _fold(
        self, new_members: DataFrame, owner_lookup: DataFrame, batch_id: int
    ) -> None:
        """Merge a micro-batch into the summaries. ``owner_lookup`` maps each container to its ``user_id``."""

    def _writer(self, materialize: Materializer) -> DataStreamWriter:
        owned_containers = filter_known_owners(containers(self.snapshot), self.snapshot)
        owner_lookup = materialize(owned_containers.select(*CONTAINER_KEY, "user_id"))
        return members(self._live).writeStream.foreachBatch(
            lambda df, batch_id: self._fold(df, owner_lookup, batch_id)
        )


class QualifiedOwnerStream(_OwnerTimelineStream):
    """Appends each owner to ``queue`` exactly once, in the batch where its entry count exceeds the threshold.

    The result's ``qualified_at`` is the timestamp of the qualifying entry in event-time order, nulls last.
    It depends only on an owner's earliest entries, so only those are stored.
    """

    @cached_property
    def queue(self) -> AppendTable:
        return AppendTable(
            self.spark, self.output / "export_queue", "user_id string, batch long"
        )

    @cached_property
    def _earliest(self) -> UpsertTable:
        schema = "user_id string, earliest array<struct<position int, created_at timestamp_ntz>>"
        return UpsertTable(
            self.spark, self.output / "earliest_entries", schema, key="user_id"
        )

    def result(self) -> DataFrame:
        entries = self._earliest.read().selectExpr("user_id", "inline(earliest)")
        entries = entries.filter(col("position") == self.rules.more_than + 1)
        return entries.selectExpr("user_id", "created_at AS qualified_at")

    def _fold(
        self, new_members: DataFrame, owner_lookup: DataFrame, batch_id: int
    ) -> None:
        min_count = self.rules.more_than + 1
        order = [asc_nulls_last("created_at")]
        candidates = skew_join(
            top_per_group(new_members, CONTAINER_KEY, order, min_count),
            owner_lookup,
            CONTAINER_KEY,
        )
        new_entries = (
            top_per_group(candidates, "user_id", order, min_count)
            .groupBy("user_id")
            .agg(collect_list(struct("position", "created_at")).alias("arrived"))
        )
        timestamps = f"slice(array_sort(concat(arrived, nvl(earliest, array())).created_at), 1, {min_count})"
        merged = (
            new_entries.join(
                self._earliest.read(only=new_entries.select("user_id")),
                "user_id",
                "left",
            )
            .selectExpr(
                "user_id",
                "earliest AS before",
                f"transform({timestamps}, (time, i) -> struct(i + 1 AS position, time AS created_at)) AS earliest",
            )
            .filter("NOT (before <=> earliest)")
        )
        with cached(merged):
            newly_qualified = merged.filter(
                f"size(earliest) = {min_count} AND zeroifnull(array_size(before)) < {min_count}"
            )
            # Write the queue first: a replayed batch finds the same owners only until the summaries are updated.
            self.queue.append(
                newly_qualified.withColumn("batch", lit(batch_id)), batch_id
            )
            self._earliest.upsert(merged, batch_id)


class EditingSessionStream(_OwnerTimelineStream):
    """Maintains ``sessions`` by sessionizing each owner's entries, splitting on gaps longer than ``gap_minutes``.

    A late-arriving row may extend a session or merge two; the superseded sessions are deleted.
    """

    def __init__(self, *args: Any, gap_minutes: int = 30, **kwargs: Any) -> None:
        super().__init__(*args, **kwargs)
        self._gap = f"INTERVAL {gap_minutes:d} MINUTES"
        schema = "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, n_entries long"
        self.sessions = UpsertTable(
            self.spark, self.output / "sessions", schema, key=["user_id", "started_at"]
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _fold(
        self, new_members: DataFrame, owner_lookup: DataFrame, batch_id: int
    ) -> None:
        with cached(self._fragments(new_members, owner_lookup)) as fragments:
            time_bounds = fragments.groupBy("user_id").agg(
                expr(f"min(started_at) - {self._gap} AS since"),
                expr(f"max(ended_at) + {self._gap} AS until"),
            )
            stored_sessions = self.sessions.read(only=time_bounds.select("user_id"))
            in_range = stored_sessions.join(time_bounds, "user_id").filter(
                "ended_at >= since AND started_at <= until"
            )
            spans = in_range.selectExpr(*fragments.columns, "true AS stored").union(
                fragments.selectExpr("*", "false")
            )
            self.sessions.upsert(self._merge(spans), batch_id)

    def _fragments(self, new_members: DataFrame, owner_lookup: DataFrame) -> DataFrame:
        """Pre-aggregate the batch into one time span per owner and tumbling window (``slot``).

        The window length equals the session gap, so entries in a window always share a session. An owner's
        window count is bounded by the time range, regardless of its number of entries.
        """
        span_aggs = [
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_entries").alias("n_entries"),
        ]
        slot = f"(created_at - TIMESTAMP_NTZ '0001-01-01') DIV {self._gap} AS slot"
        spans = (
            new_members.filter("created_at IS NOT NULL")
            .selectExpr(
                *CONTAINER_KEY,
                slot,
                "created_at AS started_at",
                "created_at AS ended_at",
                "1 AS n_entries",
            )
            .groupBy(*CONTAINER_KEY, "slot")
            .agg(*span_aggs)
        )
        return (
            skew_join(spans, owner_lookup, CONTAINER_KEY)
            .groupBy("user_id", "slot")
            .agg(*span_aggs)
            .drop("slot")
        )

    def _merge(self, spans: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus a tombstone for each stored session merged into another."""
        owner_window = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
        prev_max_end = F.max("ended_at").over(
            owner_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        over_session = "OVER (PARTITION BY user_id, session)"
        return (
            spans.withColumn(
                "after_gap", col("started_at") > prev_max_end + expr(self._gap)
            )
            .withColumn("session", count_if("after_gap").over(owner_window))
            .selectExpr(
                "user_id",
                "started_at",
                f"max(ended_at) {over_session} AS ended_at",
                f"sum(n_entries) {over_session} AS n_entries",
                f"started_at > min(started_at) {over_session} AS _deleted",
                f"bool_and(stored) {over_session} AS untouched",
                "stored",
            )
            .filter("NOT untouched AND (stored OR NOT _deleted)")
            .dropDuplicates(["user_id", "started_at"])
        )
