"""Shared storage access for files that Spark has no reader or writer for."""

import filecmp
import io
import logging
import os
import posixpath
import re
import stat
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

log = logging.getLogger(__name__)

_LOCAL_SCHEME = re.compile(r"^file:(//)?")
_REMOTE_LOCATION = re.compile(
    r"(?P<scheme>\w+)://(?P<authority>[^/]*)(?P<path>.*)", re.DOTALL
)
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_AHEAD_BYTES = 1 << 16
BLOCK_BYTES = 1 << 20


def unique_name(label: str) -> str:
    """Generate a file or folder name that is unique across runs and task attempts."""
    return f"{label}-{uuid.uuid4().hex}"


def read_blocks(file: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield the next ``length`` bytes of ``file`` in blocks of at most ``BLOCK_BYTES``."""
    while length > 0:
        block = file.read(min(length, BLOCK_BYTES))
        if not block:
            raise OSError(f"the file ends {length} bytes early")
        length -= len(block)
        yield block


@cache
def _connect(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


class Folder:
    """A folder accessible to every executor: a mounted path, or a URI such as ``hdfs://`` or ``s3a://``.

    Methods take paths relative to the folder and never decode or expand them, so names may contain ``%``,
    ``*`` or spaces. A path without a scheme is always treated as a mounted path, including when passed to Spark.
    """

    def __init__(self, location: "Location") -> None:
        location = _LOCAL_SCHEME.sub("", str(location))
        remote = _REMOTE_LOCATION.fullmatch(location)
        self.is_mounted = remote is None
        if remote:
            self._fs, base_path = _connect(remote["scheme"], remote["authority"])
            self._root = base_path.rstrip("/") + remote["path"].rstrip("/")
            self.uri = location.rstrip("/")
        else:
            self._fs = fs.LocalFileSystem()
            self._root = os.path.abspath(location)
            self.uri = f"file://{self._root}"

    def __str__(self) -> str:
        return self.uri

    def __repr__(self) -> str:
        return f"Folder({self.uri!r})"

    def __reduce__(self) -> tuple:
        return Folder, (self.uri,)

    def __truediv__(self, rel_path: str) -> "Folder":
        return Folder(f"{self.uri}/{rel_path}")

    def path(self, rel_path: str = "") -> str:
        """Return the full path within the file system. For a mounted folder, it can be passed to ``open``."""
        return f"{self._root}/{rel_path}" if rel_path else self._root

    def exists(self, rel_path: str = "") -> bool:
        return self._fs.get_file_info(self.path(rel_path)).type != fs.FileType.NotFound

    def size(self, rel_path: str = "") -> int | None:
        """Return the file size in bytes, or None if there is no file at that path."""
        return self._fs.get_file_info(self.path(rel_path)).size

    def children(self, rel_path: str = "") -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_folder)`` for each direct child, even if hidden, or nothing if the path is missing."""
        if not self.exists(rel_path):
            return
        if self.is_mounted:
            with os.scandir(self.path(rel_path)) as entries:
                yield from ((entry.name, entry.is_dir()) for entry in entries)
        else:
            for info in self._fs.get_file_info(fs.FileSelector(self.path(rel_path))):
                yield info.base_name, info.type == fs.FileType.Directory

    def walk(self, rel_path: str = "") -> Iterator[str]:
        """Recursively yield the paths of all files under ``rel_path``, relative to this folder."""
        for name, is_folder in self.children(rel_path):
            child = posixpath.join(rel_path, name)
            yield from self.walk(child) if is_folder else [child]

    def make_dirs(self, rel_path: str = "") -> None:
        self._fs.create_dir(self.path(rel_path))

    def open(self, rel_path: str = "") -> BinaryIO:
        return io.BufferedReader(
            self._fs.open_input_file(self.path(rel_path)), _READ_AHEAD_BYTES
        )

    def create(self, rel_path: str) -> pa.NativeFile:
        """Open a file for writing, creating parent folders if needed."""
        try:
            return self._fs.open_output_stream(self.path(rel_path), compression=None)
        except FileNotFoundError:
            self.make_dirs(posixpath.dirname(rel_path))
            return self._fs.open_output_stream(self.path(rel_path), compression=None)

    def open_range(self, rel_path: str, offset: int) -> BinaryIO:
        """Open a file for writing at ``offset`` without truncating it. Remote files can only be written in full."""
        if not self.is_mounted:
            if offset:
                raise io.UnsupportedOperation(
                    f"files in {self} can be written only from their start"
                )
            return self.create(rel_path)
        self.make_dirs(posixpath.dirname(rel_path))
        file = open(os.open(self.path(rel_path), os.O_WRONLY | os.O_CREAT, 0o666), "wb")
        file.seek(offset)
        return file

    def read(self, rel_path: str) -> bytes:
        with self._fs.open_input_file(self.path(rel_path)) as file:
            return file.read()

    def write(self, rel_path: str, content: bytes) -> None:
        with self.create(rel_path) as file:
            file.write(content)

    @property
    def renames_folders(self) -> bool:
        return self.is_mounted or self._fs.type_name == "hdfs"

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Object stores cannot rename folders, so their files are moved individually."""
        self.make_dirs(posixpath.dirname(target))
        if self.renames_folders or self.size(source) is not None:
            self._fs.move(self.path(source), self.path(target))
        else:
            for file in list(self.walk(source)):
                self.move(file, target + file.removeprefix(source))

    def link(self, source: str, target: str) -> bool:
        """Try to create a hard link. Requires a mounted file system that supports them and an unused ``target``."""
        if not self.is_mounted or not os.access(self.path(source), os.F_OK):
            return False
        with suppress(OSError):
            try:
                os.link(self.path(source), self.path(target))
            except FileNotFoundError:
                self.make_dirs(posixpath.dirname(target))
                os.link(self.path(source), self.path(target))
            return True
        return False

    def holds(self, rel_path: str, content: bytes) -> bool:
        """Return whether a mounted path is a regular file (not a symlink) with exactly this content."""
        with suppress(OSError):
            info = os.lstat(self.path(rel_path))
            return (
                stat.S_ISREG(info.st_mode)
                and info.st_size == len(content)
                and self.read(rel_path) == content
            )
        return False

    def share_equal_files(self, staging_dir: str, previous_dir: str) -> None:
        """Deduplicate files in ``staging_dir`` by hard-linking to identical files at the same path in ``previous_dir``.

        This is only a space optimization. Files are left unchanged if the storage does not support hard links.
        """
        if not self.is_mounted or not self.exists(previous_dir):
            return
        temp_link = self.path(unique_name(staging_dir))
        with suppress(OSError):
            for file in list(self.walk(staging_dir)):
                new, old = self.path(file), self.path(
                    previous_dir + file.removeprefix(staging_dir)
                )
                with suppress(FileNotFoundError, NotADirectoryError):
                    old_stat, new_stat = os.lstat(old), os.lstat(new)
                    stat_match = (old_stat.st_mode, old_stat.st_size) == (
                        new_stat.st_mode,
                        new_stat.st_size,
                    )
                    if (
                        stat_match
                        and not os.path.samestat(old_stat, new_stat)
                        and filecmp.cmp(old, new, shallow=False)
                    ):
                        os.link(old, temp_link)
                        os.replace(temp_link, new)

    @contextmanager
    def temporary(self, label: str) -> Iterator[str]:
        """Create a uniquely named temporary subfolder, yield its name, and delete it on exit.

        The library never deletes anything outside these folders.
        """
        name = unique_name(label)
        self.make_dirs(name)
        try:
            yield name
        finally:
            try:
                self._fs.delete_dir(self.path(name))
            except OSError as error:
                log.warning(
                    "Could not remove the temporary folder %s: %s", self / name, error
                )


Location = str | os.PathLike | Folder
