"""Track job runs in an output folder, and stage and publish their output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quizcrate.operators.files import Batches, for_each_partition, spread, iter_tuples
from quizcrate.runtime import read_parquet, save_table
from quizcrate.storage import Folder, Location

_RUNS_FOLDER = "runs"


@dataclass(frozen=True)
class Run:
    """A numbered job run, with its own folder for run metadata and backups of the output it replaces.

    Files under ``runs/<number>/superseded`` are never read again; prune them with a storage retention policy.
    Concurrent runs against the same output folder are not supported.
    """

    output: Folder
    number: int

    @classmethod
    def begin(cls, location: Location) -> "Run":
        output = location if isinstance(location, Folder) else Folder(location)
        run = cls(
            output, 1 + max((run.number for run in cls.history(output)), default=0)
        )
        output.write(run.own("_STARTED"), b"")
        return run

    @classmethod
    def history(cls, output: Folder) -> list["Run"]:
        """List all runs started in ``output``, including incomplete ones."""
        return [
            cls(output, int(name))
            for name, _ in output.children(_RUNS_FOLDER)
            if name.isdecimal()
        ]

    def own(self, name: str = "") -> str:
        """Return a path in this run's folder, relative to the output folder."""
        return f"{_RUNS_FOLDER}/{self.number:06d}/{name}".rstrip("/")

    def superseded(self, target: str) -> str:
        """Return this run's backup path for the previous output at ``target``."""
        return self.own(f"superseded/{target}")

    def supersede(self, targets: DataFrame) -> None:
        """Move any existing output at each ``path`` in ``targets`` to this run's backup folder."""
        for_each_partition(spread(targets, "path"), self._supersede)

    def _supersede(self, batches: Batches) -> None:
        for (target,) in iter_tuples(batches):
            if self.output.exists(target):
                self.output.move(target, self.superseded(target))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table to this run's folder."""
        return save_table(df, self.output / self.own(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a Parquet table to ``<output>/<name>``, replacing the previous one only after the write completes."""
        self.save(f"staged/{name}", df)
        self.release(name)
        return read_parquet(df.sparkSession, [self.output / name], df.schema)

    def release(self, name: str) -> None:
        """Move any existing ``<output>/<name>`` to the backup folder, then promote ``staged/<name>`` if it exists."""
        for source, target in (
            (name, self.superseded(name)),
            (self.own(f"staged/{name}"), name),
        ):
            if self.output.exists(source):
                self.output.move(source, target)
