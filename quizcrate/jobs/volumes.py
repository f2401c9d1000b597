"""Multi-volume export for owners whose data is too large to deliver as a single archive."""

from pyspark.sql import DataFrame

from quizcrate.functions.accounts import format_path
from quizcrate.jobs.packing import Contents, packing
from quizcrate.jobs.parts import in_volumes, volume_bundles
from quizcrate.layout import ARCHIVES_ONLY, BundleLayout
from quizcrate.rules import DEFAULT_RULES, ExportRules
from quizcrate.sources.images import ImageStore, validate_assets
from quizcrate.sources.snapshot import Snapshot
from quizcrate.storage import Location

# Sort revisions once so the much larger record sort can use their numeric keys instead of their text.
_REVISION_ORDER = ["item_id", "item_title", "item_doc", "explanation_doc"]
_RECORD_ORDER = ["source", "item_id", "context", "text_key"]


def split_large_bundles(
    snapshot: Snapshot,
    assets: ImageStore,
    output: Location,
    rules: ExportRules = DEFAULT_RULES,
    records_per_volume: int = 500,
    layout: BundleLayout = ARCHIVES_ONLY,
) -> DataFrame:
    """Write ``zipped/<username>/<volume>.zip``, then publish and return the volume manifest.

    Each volume is self-contained: it holds its records, the full profile and the images those records
    reference. Records are sorted by source (challenge records first), revision id, context and content, so the
    same snapshot always produces the same volumes.
    """
    snapshot.check()
    validate_assets(assets)
    with packing(snapshot, output, rules, layout) as packer:
        owners, revisions = packer.together(
            packer.admit_owners, lambda: packer.encode_revisions(*_REVISION_ORDER)
        )
        records = packer.index_records(
            owners, revisions, "user_id", "item_id", "context", "links"
        )
        records = in_volumes(records, _RECORD_ORDER, records_per_volume, packer.stash)
        files = packer.list_files(records, assets)
        volumes = packer.stash(packer.measure(volume_bundles(owners, records), files))
        packer.set_aside_volumes(owners)
        write_results, _ = packer.together(
            lambda: packer.write(Contents(volumes, records, revisions, files, assets)),
            lambda: packer.report_missing(volumes, files),
        )
        written_volumes = volumes.join(write_results, "bundle").withColumn(
            "path", format_path(layout.path, "bundle")
        )
        manifest = written_volumes.select(
            "user_id",
            "username",
            "volume",
            "path",
            "n_records",
            "n_images",
            "image_bytes",
            "n_missing",
            "n_bytes",
        )
        return packer.run.publish("volumes", manifest)
