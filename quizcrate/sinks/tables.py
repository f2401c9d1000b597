"""Versioned Parquet tables with idempotent writes. Failed writes are never visible to readers."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from quizcrate.operators.joins import Keys, as_key_list, skew_join
from quizcrate.runtime import Schema, as_struct, read_parquet
from quizcrate.storage import Folder, Location, unique_name

_COMPLETE, _COMPACTED = "_COMPLETE", "_COMPACTED"


class AppendTable:
    """An append-only table that stores each write in its own ``version=<n>`` folder."""

    def __init__(self, spark: SparkSession, location: Location, schema: Schema) -> None:
        self.spark = spark
        self.folder = Folder(location)
        self.schema = as_struct(schema).toNullable()

    def has(self, version: int, marker: str = _COMPLETE) -> bool:
        return self.folder.exists(f"version={version}/{marker}")

    def versions(self) -> Iterator[int]:
        """Return the committed versions, latest first."""
        names = [name.removeprefix("version=") for name, _ in self.folder.children()]
        return filter(
            self.has,
            sorted((int(name) for name in names if name.isdecimal()), reverse=True),
        )

    def append(self, df: DataFrame, version: int, *markers: str) -> None:
        """Append ``df``, skipping the write if the version is already committed (e.g. a replayed micro-batch)."""
        if self.has(version):
            return
        staging_dir = unique_name("_staged")
        df.to(self.schema).write.parquet((self.folder / staging_dir).uri)
        if self.folder.exists(f"version={version}"):
            self.folder.move(f"version={version}", unique_name("_abandoned"))
        self.folder.move(staging_dir, f"version={version}")
        for marker in (*markers, _COMPLETE):
            self.folder.write(f"version={version}/{marker}", b"")

    def read(self, versions: list[int] | None = None) -> DataFrame:
        selected = self.versions() if versions is None else versions
        return read_parquet(
            self.spark,
            [self.folder / f"version={version}" for version in selected],
            self.schema,
        )


class UpsertTable:
    """A merge-on-read table with one row per key, updated through upserts.

    Upserts write only the changed rows, and reads select the latest row for each key. Every
    ``compact_every``-th upsert compacts the table by rewriting it in full, which bounds the merge cost;
    versions before the latest compaction are no longer read and may be pruned.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: Schema,
        key: Keys,
        compact_every: int = 16,
    ) -> None:
        self.key = as_key_list(key)
        self.columns = as_struct(schema).names
        self._compact_every = compact_every
        log_schema = (
            StructType(list(as_struct(schema)))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        self._log = AppendTable(spark, location, log_schema)

    def next_version(self) -> int:
        return 1 + next(self._log.versions(), -1)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts.

        ``only`` contains a subset of the key columns. Rows with no match in it are filtered out before merging.
        """
        live_versions = self._live_versions()
        changes = self._log.read(live_versions)
        if only is not None:
            changes = skew_join(changes, only, only.columns, "left_semi")
        return self._newest(changes, merge=len(live_versions) > 1).select(*self.columns)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace rows by key. A row whose optional ``_deleted`` column is true deletes its key."""
        deleted_expr = "_deleted" if "_deleted" in df.columns else "false AS _deleted"
        changes = df.selectExpr(
            *self.columns, f"{version:d}L AS _version", deleted_expr
        )
        live_versions = self._live_versions()
        if len(live_versions) < self._compact_every:
            self._log.append(changes, version)
        else:
            self._log.append(
                self._newest(changes.unionByName(self._log.read(live_versions))),
                version,
                _COMPACTED,
            )

    def increase(self, deltas: DataFrame, version: int) -> None:
        """Increment each key's counts by ``deltas``, starting from 0. Replaying a version is a no-op."""
        sum_exprs = [
            F.sum(name).alias(name) for name in self.columns if name not in self.key
        ]
        current_counts = self.read(only=deltas.select(*self.key))
        self.upsert(
            current_counts.unionByName(deltas).groupBy(*self.key).agg(*sum_exprs),
            version,
        )

    def _live_versions(self) -> list[int]:
        live_versions = []
        for version in self._log.versions():
            live_versions.append(version)
            if self._log.has(version, _COMPACTED):
                break
        return live_versions

    def _newest(self, changes: DataFrame, merge: bool = True) -> DataFrame:
        if merge:
            latest_row = max_by(struct(*changes.columns), "_version").alias("row")
            changes = changes.groupBy(*self.key).agg(latest_row).select("row.*")
        return changes.filter("NOT _deleted")
