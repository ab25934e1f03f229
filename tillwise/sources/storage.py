"""Hadoop FileSystem helpers for folders and small files on the cluster's configured storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        return checkpoint_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder inside the shared folder. It is deleted when the application exits."""
    folder = join_path(shared_folder(spark), f"tillwise-{uuid.uuid4().hex}")
    filesystem, path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a folder from `create_scratch_folder` and delete it when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        filesystem, path = _get_filesystem_and_path(spark, folder)
        filesystem.delete(path, True)


def join_path(folder: str, *parts: str) -> str:
    """Join path parts with forward slashes, which works for both URIs and plain paths."""
    return "/".join([str(folder).rstrip("/"), *parts])


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified Hadoop path, which is independent of the working directory."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves the same way on every machine and outside Spark."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    uri = filesystem.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def find_last_matching_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last file, in sort order, matching a glob pattern, or None if none match."""
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    matches = filesystem.globStatus(path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    names = (
        entry.getPath().getName()
        for entry in (filesystem.listStatus(path) if filesystem.exists(path) else ())
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def reads_from_location(df: DataFrame, location: str) -> bool:
    """Return whether any of the DataFrame's input files is at or under ``location``."""
    prefix = unquote(urlsplit(qualified_uri(df.sparkSession, location)).path) + "/"
    return any(
        f"{unquote(urlsplit(file).path)}/".startswith(prefix)
        for file in df.inputFiles()
    )


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = _get_filesystem_and_path(spark, file)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Create or overwrite a small text file, skipping the write if its content is unchanged."""
    filesystem, path = _get_filesystem_and_path(spark, file)
    if filesystem.exists(path) and read_text(spark, file) == text:
        return
    stream = filesystem.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
