"""Streaming jobs that maintain tables from incoming placements."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from quizcrate.functions.bundle_json import RECORD_SCHEMA
from quizcrate.functions.scalars import render_kind
from quizcrate.operators.joins import find_hot_keys_per_column, salted_join, skew_join
from quizcrate.plans.keys import encode_snapshot_ids, with_binary_ids
from quizcrate.plans.records import revisions, with_tags
from quizcrate.runtime import (
    Materializer,
    cached,
    run_concurrently,
    staged_job_settings,
)
from quizcrate.sinks.tables import AppendTable, UpsertTable
from quizcrate.streaming.base import (
    StreamJob,
    deduplicate_stream,
    for_each_batch,
    for_each_state_update,
)


class _PlacementStream(StreamJob):
    @property
    def _placements(self) -> DataFrame:
        return self._live["challenge_item"]


def enrich(
    placements: DataFrame, lookups: dict[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join a micro-batch to the lookup table for each join key, salting the keys that are hot in this batch."""
    for hot_keys in find_hot_keys_per_column(placements, *lookups):
        placements = salted_join(
            placements,
            lookups[hot_keys.column],
            hot_keys.column,
            hot_keys,
            "createdAt",
            how,
        )
    return placements


class ChallengeRecordStream(_PlacementStream):
    """Appends each placement's enriched, tagged records to ``records``, regardless of owner size."""

    @cached_property
    def records(self) -> AppendTable:
        return AppendTable(
            self.spark,
            self.output / "records",
            f"{RECORD_SCHEMA}, created_at timestamp_ntz",
        )

    def result(self) -> DataFrame:
        return self.records.read()

    def _writer(self, materialize: Materializer) -> DataStreamWriter:
        snapshot = self.snapshot
        challenges = snapshot["challenge"].selectExpr(
            "id AS challengeId", "ownerId AS user_id", "title AS context"
        )
        accounts = snapshot["app_user"].selectExpr("id AS user_id")
        owned = skew_join(
            with_binary_ids(challenges, "challengeId"), accounts, "user_id"
        )
        keyed = with_binary_ids(
            revisions(snapshot).withColumn("id", col("item_id")), "item_id"
        ).drop("draft_of")
        tagged = (
            with_tags(keyed, encode_snapshot_ids(snapshot))
            .drop("item_id")
            .withColumnRenamed("id", "item_id")
        )
        with staged_job_settings(self.spark):
            owned, tagged = run_concurrently(
                self.spark, lambda: materialize(owned), lambda: materialize(tagged)
            )
        tagged = with_binary_ids(
            tagged.withColumn("itemRevisionId", col("item_id")), "itemRevisionId"
        )
        lookups = {"challengeId": owned, "itemRevisionId": tagged}

        def append_batch(
            placements: DataFrame, batch_id: int, materialize_batch: Materializer
        ) -> None:
            with staged_job_settings(placements.sparkSession):
                records = enrich(
                    materialize_batch(with_binary_ids(placements, *lookups)), lookups
                )
                self.records.append(
                    records.withColumnRenamed("createdAt", "created_at"), batch_id
                )

        return for_each_batch(self._placements, append_batch)


class PlacementIntakeStream(_PlacementStream):
    """Deduplicates an at-least-once feed and routes each distinct row to ``accepted`` or ``quarantine``.

    Duplicates are dropped however late they arrive, so the state retains every distinct row ever seen.
    """

    _SCHEMA = "challenge_id string, revision_id string, created_at timestamp_ntz, status string"
    _STATUS = """CASE WHEN challengeId IS NULL OR itemRevisionId IS NULL THEN 'null_key'
                      WHEN has_challenge IS NULL THEN 'unknown_challenge'
                      WHEN has_item_revision IS NULL THEN 'unknown_revision'
                      WHEN createdAt IS NULL THEN 'null_time'
                      ELSE 'accepted' END"""

    @cached_property
    def accepted(self) -> AppendTable:
        return AppendTable(self.spark, self.output / "accepted", self._SCHEMA)

    @cached_property
    def quarantine(self) -> AppendTable:
        return AppendTable(self.spark, self.output / "quarantine", self._SCHEMA)

    def result(self) -> DataFrame:
        return self.accepted.read().union(self.quarantine.read())

    def _writer(self, materialize: Materializer) -> DataStreamWriter:
        known_ids = {
            key: materialize(
                self.snapshot[parent]
                .selectExpr(f"id AS {key}", f"true AS has_{parent}")
                .distinct()
            )
            for key, parent in {
                "challengeId": "challenge",
                "itemRevisionId": "item_revision",
            }.items()
        }

        def validate_and_route(new_rows: DataFrame, batch_id: int) -> None:
            validated = enrich(new_rows, known_ids, "left").selectExpr(
                "challengeId AS challenge_id",
                "itemRevisionId AS revision_id",
                "createdAt AS created_at",
                f"{self._STATUS} AS status",
            )
            with cached(validated):
                self.accepted.append(validated.filter("status = 'accepted'"), batch_id)
                self.quarantine.append(
                    validated.filter("status != 'accepted'"), batch_id
                )

        return for_each_state_update(
            deduplicate_stream(self._placements, self._placements.columns),
            validate_and_route,
        )


class DailyPlacementStream(_PlacementStream):
    """Maintains ``days``: placement and exact distinct owner counts per day and kind. Late rows update past days."""

    @cached_property
    def days(self) -> UpsertTable:
        schema = "day date, kind string, n_placements long, n_owners long"
        return UpsertTable(
            self.spark, self.output / "days", schema, key=["day", "kind"]
        )

    @cached_property
    def _active(self) -> UpsertTable:
        """Owners already counted for each day and kind."""
        schema = "day date, kind string, user_id string"
        return UpsertTable(
            self.spark,
            self.output / "active_owners",
            schema,
            key=["day", "kind", "user_id"],
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def _writer(self, materialize: Materializer) -> DataStreamWriter:
        challenges = self.snapshot["challenge"].withColumn(
            "kind", render_kind("renderType")
        )
        challenges = challenges.selectExpr(
            "id AS challengeId", "ownerId AS user_id", "kind"
        )

        def upsert_counts(
            placements: DataFrame, batch_id: int, materialize_batch: Materializer
        ) -> None:
            counts = materialize_batch(placements.groupBy("challengeId", "day").count())
            key = self._active.key
            per_owner = materialize_batch(
                challenges.join(counts, "challengeId")
                .groupBy(*key)
                .agg(F.sum("count").alias("n"))
            )
            active_owners = per_owner.select(*key).dropna()
            new_owners = materialize_batch(
                active_owners.join(
                    self._active.read(only=active_owners), key, "left_anti"
                )
            )
            increments = per_owner.selectExpr(
                "day", "kind", "n AS n_placements", "0 AS n_owners"
            )
            # Update the daily counts first: until the owners are recorded, a replay finds the same new owners.
            self.days.increase(
                increments.union(new_owners.selectExpr("day", "kind", "0", "1")),
                batch_id,
            )
            self._active.upsert(new_owners, batch_id)

        timestamped = self._placements.filter("createdAt IS NOT NULL")
        return for_each_batch(
            timestamped.selectExpr("challengeId", "date(createdAt) AS day"),
            upsert_counts,
        )
