"""Multi-member gzip files that tasks write to the cluster's shared storage and read by byte range."""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

from pyarrow import NativeFile, fs

Tag = TypeVar("Tag")

MAX_FILE_BYTES = 2**30
MAX_FILE_MEMBERS = 100_000
COMPRESSION_LEVEL = 4


class Location(NamedTuple):
    """The file name and byte range of a gzip member within a folder."""

    file: str
    offset: int
    length: int


def write_members(
    folder: str,
    suffix: str,
    records: Iterable[tuple[Tag, bytes]],
    make_header: Callable[[], bytes] | None = None,
    file_bytes: int = MAX_FILE_BYTES,
) -> Iterator[list[tuple[Tag, Location]]]:
    """Write one gzip member per record to size-bounded files, yielding the tags and locations for each file.

    ``make_header`` builds the first member of each file. Files are renamed into place only when complete,
    and are named by content hash. This makes writes idempotent: a retried task creates no duplicates.
    """
    filesystem, path = fs.FileSystem.from_uri(folder)
    members = (
        (tag, gzip.compress(content, COMPRESSION_LEVEL, mtime=0))
        for tag, content in records
    )
    while next_member := next(members, None):
        filesystem.create_dir(path)
        temp_path, digest, entries = (
            f"{path}/.{uuid.uuid4().hex}.draft",
            hashlib.sha256(),
            [],
        )
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            size = (
                file.write(gzip.compress(make_header(), mtime=0)) if make_header else 0
            )
            while next_member:
                tag, member = next_member
                entries.append((tag, size, len(member)))
                size += file.write(member)
                digest.update(member)
                next_member = (
                    next(members, None)
                    if size < file_bytes and len(entries) < MAX_FILE_MEMBERS
                    else None
                )
        name = digest.hexdigest()[:32] + suffix
        filesystem.move(temp_path, f"{path}/{name}")
        yield [(tag, Location(name, offset, length)) for tag, offset, length in entries]


class MemberReader:
    """Reads individual gzip members from a folder, keeping the last file open and caching the last member."""

    def __init__(self, folder: str) -> None:
        self._store, self._path = fs.FileSystem.from_uri(folder)
        self._file: NativeFile | None = None
        self._location = Location("", 0, 0)
        self._content = b""

    def read(self, location: Location) -> bytes:
        """Return the decompressed content of a member. Raise an error if it is corrupt."""
        if location.file != self._location.file:
            self.close()
            self._file = self._store.open_input_file(f"{self._path}/{location.file}")
        if location != self._location:
            self._content = gzip.decompress(
                self._file.read_at(location.length, location.offset)
            )
            self._location = location
        return self._content

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
