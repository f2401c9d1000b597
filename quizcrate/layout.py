"""Output paths and file layout for bundles."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

ITEMS_FILE = "items.json"
METADATA_FILE = "metadata.json"
IMAGE_FOLDER = "images/"

FOLDER_PATH = "unzipped/{}"
ARCHIVE_PATH = "zipped/{}.zip"


class Framing(NamedTuple):
    """The prefix, separator and suffix bytes of a file assembled from multiple rows."""

    opening: bytes = b""
    separator: bytes = b""
    closing: bytes = b""


JSON_ARRAY = Framing(b"[", b",", b"]")


@dataclass(frozen=True)
class BundleLayout:
    """Options for writing bundles.

    Attributes:
        folder: path template for a bundle's folder, with ``{}`` for the bundle name; None disables folder output.
        archive: path template for a bundle's ZIP archive; None disables archive output.
        framings: the framing of each file assembled from multiple rows, keyed by file name.
        level: the deflate compression level.
        slice_bytes: content size above which a bundle is split across multiple write tasks.
        shared_writes: whether tasks may write different byte ranges of one file concurrently. Requires a mounted
            file system. If unsupported or disabled, slices are compressed in parallel and appended by one task.
        entry: if set, write only this file or subfolder of a bundle's folder and preserve the other entries.
        linked: the subfolder whose files are deduplicated across bundle folders using hard links.
            If None, or if the storage does not support hard links, each folder gets its own copies.
    """

    folder: str | None = FOLDER_PATH
    archive: str | None = ARCHIVE_PATH
    framings: Mapping[str, Framing] = field(
        default_factory=lambda: {ITEMS_FILE: JSON_ARRAY}
    )
    level: int = 9
    slice_bytes: int = 16 << 20
    shared_writes: bool = True
    entry: str | None = None
    linked: str | None = IMAGE_FOLDER

    @property
    def path(self) -> str:
        """The path template used in manifests: the archive if enabled, otherwise the folder."""
        return self.archive or self.folder


DEFAULT_LAYOUT = BundleLayout()
FOLDERS_ONLY = BundleLayout(archive=None)
ARCHIVES_ONLY = BundleLayout(folder=None)
