"""File stream sources, the base class for streaming jobs, and shared helpers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.runtime import Materializer, cached, default_settings, scratch_tables
from quizcrate.sources.images import ASSET_SCHEMA
from quizcrate.sources.snapshot import MEMBER_TABLES, SCHEMAS, Snapshot
from quizcrate.storage import Folder, Location

_FEED_SCHEMAS = SCHEMAS | {"asset": ASSET_SCHEMA}

# State is never evicted and would outgrow the heap, so use RocksDB unless the session overrides the provider.
# Changelog checkpointing stays disabled: with it, a killed task in Spark 4.1.2 can leave the store unloadable.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


@dataclass(frozen=True)
class FileStreamSources:
    """Streaming sources that read new Parquet files recursively from ``<root>/<table>/``."""

    root: Location
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(_FEED_SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet((Folder(self.root) / table).uri, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for a streaming query and the tables that it maintains in ``output``.

    ``snapshot`` provides the static tables. Offsets and state are checkpointed to ``<output>/checkpoint``,
    so a new job with the same output resumes where the previous one stopped, with exactly-once semantics.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        feeds: FileStreamSources,
        output: Location,
        rules: ExportRules = DEFAULT_RULES,
    ) -> None:
        self.spark = snapshot.spark
        self.snapshot = snapshot
        self.feeds = feeds
        self.output = Folder(output)
        self.rules = rules

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last processed micro-batch."""

    @abstractmethod
    def _writer(self, materialize: Materializer) -> DataStreamWriter:
        """Build the streaming plan and sink. ``materialize`` avoids recomputing derived static tables per batch."""

    @contextmanager
    def running(self, **trigger: str | bool) -> Iterator[StreamingQuery]:
        """Run the query within the context, passing ``trigger`` to ``DataStreamWriter.trigger`` (default: 1 minute).

        Materialized static tables are deleted when the query stops, so they do not accumulate across restarts.
        """
        with scratch_tables(self.spark) as materialize:
            writer = self._writer(materialize).option(
                "checkpointLocation", (self.output / "checkpoint").uri
            )
            with default_settings(self.spark, _STATE_SETTINGS):
                query = writer.trigger(
                    **trigger or {"processingTime": "1 minute"}
                ).start()
            try:
                yield query
            finally:
                query.stop()

    def run(self, **trigger: str | bool) -> None:
        with self.running(**trigger) as query:
            query.awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.run(availableNow=True)
        return self.result()

    @cached_property
    def _live(self) -> Snapshot:
        """The snapshot with items and placements replaced by streams, so that batch plans can be reused."""
        feeds = {
            name: partial(self.feeds.stream, self.spark, name) for name in MEMBER_TABLES
        }
        return self.snapshot.with_tables(**feeds)


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int, Materializer], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch, its batch ID, and a materializer scoped to that batch.

    Materialized tables have size statistics, so small batches are broadcast and static tables are not shuffled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(stream.sparkSession) as materialize:
            handler(batch_df, batch_id, materialize)

    return stream.writeStream.foreachBatch(process_batch)


def for_each_state_update(
    stateful_stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch's new or updated rows and its batch ID.

    State is committed only when a batch is fully consumed. A noop write forces this, so ``handler`` can
    safely skip a replayed batch or read it twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.write.format("noop").mode("append").save()
            handler(batch_df, batch_id)

    return stateful_stream.writeStream.outputMode("update").foreachBatch(process_batch)


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Apply ``dropDuplicates(key)``, with map-side deduplication of identical rows before the shuffle.

    Streaming deduplication has no partial aggregation step, so it would otherwise shuffle every copy of a hot row
    to the single task that holds its state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(key)
