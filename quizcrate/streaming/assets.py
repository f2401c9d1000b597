"""Streaming job that tracks the download progress of the image store."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter

from quizcrate.operators.joins import find_hot_keys, salted_join
from quizcrate.plans.assets import linked_asset_names
from quizcrate.plans.profiles import owner_profiles
from quizcrate.runtime import Materializer
from quizcrate.sinks.tables import UpsertTable
from quizcrate.streaming.base import StreamJob, for_each_state_update


class AssetArrivalStream(StreamJob):
    """Maintains ``readiness``: how many of each qualified owner's linked images have arrived and are readable."""

    @cached_property
    def readiness(self) -> UpsertTable:
        schema = "user_id string, n_linked long, n_arrived long, n_pending long, arrived_bytes long, ready boolean"
        return UpsertTable(self.spark, self.output / "readiness", schema, key="user_id")

    def result(self) -> DataFrame:
        return self.readiness.read()

    def _writer(self, materialize: Materializer) -> DataStreamWriter:
        owner_ids = materialize(
            owner_profiles(self.snapshot, self.rules).select("user_id")
        )
        links = materialize(
            linked_asset_names(self.snapshot, owner_ids, self.rules).select(
                "user_id", "asset_name"
            )
        )
        totals = owner_ids.unionByName(links, allowMissingColumns=True).groupBy(
            "user_id"
        )
        totals = materialize(totals.agg(count("asset_name").alias("n_linked")))
        # Version 0 initializes every owner with zero arrivals, so batch n writes version n + 1.
        self._upsert(totals.selectExpr("*", "0 AS n_arrived", "0 AS arrived_bytes"), 0)

        images = (
            self.feeds.stream(self.spark, "asset")
            .filter("content IS NOT NULL")
            .selectExpr("asset_name", "octet_length(content) AS n_bytes")
            .dropDuplicates(["asset_name"])
        )
        progress = (
            salted_join(
                links,
                images,
                "asset_name",
                find_hot_keys(links, "asset_name"),
                "user_id",
            )
            .groupBy("user_id")
            .agg(count("*").alias("n_arrived"), F.sum("n_bytes").alias("arrived_bytes"))
        )
        return for_each_state_update(
            progress,
            lambda df, batch_id: self._upsert(df.join(totals, "user_id"), batch_id + 1),
        )

    def _upsert(self, progress: DataFrame, version: int) -> None:
        updates = progress.selectExpr(
            "*", "n_linked - n_arrived AS n_pending", "n_linked = n_arrived AS ready"
        )
        self.readiness.upsert(updates, version)
