"""Partial exports that write only profiles, only questions or only images.

Each job overwrites only its own files in ``unzipped/<username>/``, so running all three produces a full export folder.
Each publishes and returns the folders it wrote to as ``folders``: ``(user_id, folder)``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from quizcrate.functions.accounts import format_path
from quizcrate.jobs.packing import Packer, packing
from quizcrate.jobs.parts import image_parts, metadata_parts, record_parts
from quizcrate.layout import (
    FOLDER_PATH,
    FOLDERS_ONLY,
    IMAGE_FOLDER,
    ITEMS_FILE,
    METADATA_FILE,
)
from quizcrate.plans.contents import build_record_metadata
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.sources.images import ImageStore, validate_assets
from quizcrate.sources.snapshot import Snapshot
from quizcrate.storage import Location

_IMAGES = IMAGE_FOLDER.rstrip("/")


def write_metadata_json(
    snapshot: Snapshot, output: Location, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Write each exported owner's profile as ``metadata.json``."""
    with packing(
        snapshot, output, rules, replace(FOLDERS_ONLY, entry=METADATA_FILE)
    ) as packer:
        owners = packer.admit_owners()
        return _write_folders(packer, owners, metadata_parts(owners))


def write_items_json(
    snapshot: Snapshot, output: Location, rules: ExportRules = DEFAULT_RULES
) -> DataFrame:
    """Write each exported owner's records as ``items.json``, challenge records first, or ``[]`` if there are none."""
    with packing(
        snapshot, output, rules, replace(FOLDERS_ONLY, entry=ITEMS_FILE)
    ) as packer:
        contents = packer.gather(assets=None)
        bundles = packer.stash(contents.bundles)
        parts = record_parts(
            bundles, contents.records, contents.revisions, packer.stash
        )
        return _write_folders(packer, bundles, parts)


def copy_owner_assets(
    snapshot: Snapshot,
    assets: ImageStore,
    output: Location,
    rules: ExportRules = DEFAULT_RULES,
) -> DataFrame:
    """Copy each exported owner's stored images to ``images/`` and report missing ones in ``missing_images``."""
    validate_assets(assets)
    with packing(
        snapshot, output, rules, replace(FOLDERS_ONLY, entry=_IMAGES)
    ) as packer:
        owners = packer.admit_owners()
        files = packer.list_files(
            build_record_metadata(snapshot, owners, rules, carried=["bundle_id"]),
            assets,
        )
        # No records are written, so only the images determine whether a folder is split into slices.
        bundles, _ = packer.together(
            lambda: packer.stash(packer.measure(owners, files.filter("stored"))),
            lambda: packer.report_missing(owners, files),
        )
        packer.set_aside(bundles.filter("n_images = 0"), f"{FOLDER_PATH}/{_IMAGES}")
        return _write_folders(
            packer, bundles, image_parts(bundles, files, assets, packer.stash)
        )


def _write_folders(packer: Packer, bundles: DataFrame, parts: DataFrame) -> DataFrame:
    written = bundles.join(packer.write_parts(bundles, parts), "bundle")
    folders = written.select(
        "user_id", format_path(packer.layout.folder, "bundle").alias("folder")
    )
    return packer.run.publish("folders", folders)
