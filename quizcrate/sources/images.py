"""Readers for the image store, either an ``(asset_name, content)`` table or a flat folder of files."""

import errno
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quizcrate.operators.files import flat_map, spread
from quizcrate.sources.files import list_folder, read_files
from quizcrate.sources.snapshot import read_table, require_columns
from quizcrate.storage import Folder, Location

ASSET_SCHEMA = "asset_name string, content binary"


@dataclass(frozen=True)
class ImageFolder:
    """A flat folder whose files are opened by name. It is never listed, so unreferenced files add no overhead."""

    location: Location

    def fetch(self, requested_assets: DataFrame) -> DataFrame:
        """Return ``(asset_name, status, content)`` per distinct name: ``read``, ``unreadable`` or ``absent``."""
        names = spread(
            requested_assets.select("asset_name").dropna().distinct(), "asset_name"
        )
        return flat_map(
            names,
            partial(_fetch, Folder(self.location)),
            "asset_name string, status string, content binary",
        )


ImageStore = DataFrame | ImageFolder


def _fetch(folder: Folder, name: str) -> Iterator[tuple]:
    if name in ("", ".", "..") or "/" in name or "\0" in name:
        yield name, "absent", None
        return
    try:
        yield name, "read", folder.read(name)
    except FileNotFoundError:
        yield name, "unreadable" if folder.exists(name) else "absent", None
    except OSError as error:
        yield name, (
            "absent" if error.errno == errno.ENAMETOOLONG else "unreadable"
        ), None


def resolve_asset_table(store: ImageStore, requested_assets: DataFrame) -> DataFrame:
    """Return a table with at least the stored files whose ``asset_name`` is in ``requested_assets``."""
    if isinstance(store, ImageFolder):
        store = store.fetch(requested_assets).filter("status != 'absent'")
    return store.select("asset_name", "content")


def validate_assets(assets: ImageStore) -> None:
    if not isinstance(assets, ImageFolder):
        require_columns("asset", assets.columns, ["asset_name", "content"])
    elif not Folder(assets.location).exists():
        raise FileNotFoundError(f"There is no folder {assets.location}")


def read_assets(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read an image store from the ``asset.parquet`` table."""
    return read_table(spark, data_dir, "asset", ASSET_SCHEMA)


def scan_assets(spark: SparkSession, folder: Location) -> DataFrame:
    """Read an image store from a flat folder, one row per file, including hidden and empty files.

    Unreadable files do not fail the scan. Their content is null and ``error`` contains the reason.
    """
    names = list_folder(spark, folder, recursive=False)
    return read_files(names, folder).withColumnRenamed("path", "asset_name")
