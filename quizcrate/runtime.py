"""Spark session utilities: shared scratch storage, checkpointing and shipping code to executors."""

import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path, PurePosixPath
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quizcrate.storage import Folder, unique_name

Schema = str | StructType
Materializer = Callable[[DataFrame], DataFrame]

BYTES_PER_TASK = 128 << 20
_STAGED_JOB_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_setup_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def session_builder(app_name: str = "quizcrate") -> SparkSession.Builder:
    """Return a session builder with the settings the jobs are tuned for. They do not affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m")
        .config("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "65536")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def staged_job_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to zstd compression and per-step shuffle file cleanup, for jobs that materialize each step.

    Without cleanup, shuffle files stay on the executors' disks until garbage collection runs on the driver.
    """
    return default_settings(spark, _STAGED_JOB_SETTINGS)


def shared_folder(spark: SparkSession) -> Folder:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out: on a cluster, a temporary folder would be
    lost with its machine and hidden from all the others.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        # Spark reports the configured directory fully qualified, with an application subdirectory appended.
        current_dir = sc.getCheckpointDir() or ""
        if (
            configured_dir
            and PurePosixPath(urlsplit(configured_dir).path or "/").as_posix()
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="quizcrate-"))
        return Folder(sc.getCheckpointDir())


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect checkpoints and materialized tables to a temporary folder that is deleted on exit.

    The checkpoint directory is application-wide, so no other job may run concurrently with this context.
    """
    shared_dir = shared_folder(spark)
    with shared_dir.temporary("job") as scratch_dir:
        spark.sparkContext.setCheckpointDir((shared_dir / scratch_dir).uri)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(shared_dir.uri.rpartition("/")[0])


def new_output_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path on shared storage, for jobs with no explicit output folder."""
    return shared_folder(spark) / unique_name(label)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def save_table(frame: DataFrame, folder: Folder) -> DataFrame:
    """Write ``frame`` as Parquet and read it back. ``folder`` must not already exist."""
    frame.write.parquet(folder.uri)
    return read_parquet(frame.sparkSession, [folder], frame.schema)


def materialize(frame: DataFrame) -> DataFrame:
    """Truncate lineage like ``checkpoint``, but use Parquet to get column pruning and size statistics."""
    return save_table(frame, new_output_folder(frame.sparkSession, "table"))


def read_parquet(
    spark: SparkSession, folders: list[Folder], schema: StructType
) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return create_literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*[folder.uri for folder in folders])


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted on exit."""
    shared_dir = shared_folder(spark)
    with shared_dir.temporary("scratch") as scratch_dir:
        yield lambda frame: save_table(
            frame, shared_dir / scratch_dir / unique_name("table")
        )


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is visible to the planner and needs no Python worker."""
    struct = as_struct(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def estimate_task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Estimate the number of tasks for work whose cost is not reflected in its input size.

    If ``n_bytes``, the total size to sort, is given, the count is high enough for each task to sort in memory.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", "1")
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions),
        -(-n_bytes // BYTES_PER_TASK),
    )


def widening_join_settings(
    spark: SparkSession, n_bytes: int = 0
) -> AbstractContextManager[None]:
    """Tune AQE for joins that widen narrow rows to ``n_bytes`` in total, since Spark sizes partitions by the input."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            estimate_task_count(spark, n_bytes)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return default_settings(spark, settings)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _setup_lock:
        # A package imported from an archive has already been distributed through --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        # Spark serves the archive to executors from its staging directory, which lasts for the application's lifetime.
        zip_path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{unique_name(package_dir.name)}.zip",
        )
        zip_path.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(zip_path, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        sc.addPyFile(str(zip_path))
        _shipped_app_ids.add(sc.applicationId)
