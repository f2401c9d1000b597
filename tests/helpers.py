import time
import zipfile
from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from quizcrate.operators.joins import ROWS_PER_SALT_BUCKET_SETTING

# Force a few hundred rows through the large-input code paths: shuffle joins, salting and many small batches.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    ROWS_PER_SALT_BUCKET_SETTING: "5",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eventually(condition: Callable[[], bool], timeout_seconds: float = 10) -> bool:
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return condition()


def plan_of(frame: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[Hashable, Future]:
    """Run ``check`` concurrently for the parameters of all selected tests that use the calling fixture.

    Small Spark queries are dominated by planning, which is single-threaded. Each test then only reads its own result.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {case: pool.submit(check, *case) for case in cases}


def unzip(archive: Path) -> dict[str, bytes]:
    """Read all files in an archive with the standard library, which also verifies their checksums."""
    with zipfile.ZipFile(archive) as zip_file:
        files = {name: zip_file.read(name) for name in zip_file.namelist()}
        assert len(files) == len(zip_file.namelist())
        return files


def write_zip(
    archive: Path,
    files: dict[str, bytes | str],
    compression: int = zipfile.ZIP_DEFLATED,
) -> None:
    with zipfile.ZipFile(archive, "w", compression) as zip_file:
        for name, content in files.items():
            zip_file.writestr(name, content)


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        path.relative_to(folder).as_posix(): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def stat_files(folder: Path) -> dict[str, tuple[int, int]]:
    """Return each file's inode and modification time, for detecting rewrites."""
    stats = {
        path.relative_to(folder).as_posix(): path.stat()
        for path in folder.rglob("*")
        if path.is_file()
    }
    return {name: (stat.st_ino, stat.st_mtime_ns) for name, stat in stats.items()}
