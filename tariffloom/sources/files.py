"""Filesystem operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Folders allocated by this run. Only these may be deleted.
_own_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the files that Spark would read at or under ``path``, listing folders lazily."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    for entry in fs.listStatus(hadoop_path):
        if not entry.getPath().getName().startswith(("_", ".")):
            entry_path = entry.getPath().toString()
            yield from (
                [entry_path] if entry.isFile() else iter_data_files(spark, entry_path)
            )


def list_folder_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of direct subfolders, or an empty list if ``path`` does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def new_folder(parent: str, label: str) -> str:
    """Return a unique path under ``parent``, marked as owned so that this run may delete it."""
    folder = f"{parent}/{label}-{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def set_mtimes_in_task_order(spark: SparkSession, folder: str) -> None:
    """Make the modification times of one write's part files in ``folder`` increase in task order.

    File streams read the oldest file first, but tasks can finish in any order. This is a no-op on
    object stores, which do not support setting modification times.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = {entry.getPath().getName(): entry for entry in fs.listStatus(hadoop_path)}
    part_files = (name for name in entries if name.startswith("part-"))
    mtime = 0
    for name in sorted(
        part_files, key=lambda name: (int(name.split("-")[1]), len(name), name)
    ):
        original_mtime = entries[name].getModificationTime()
        mtime = max(mtime + 1, original_mtime)
        if mtime != original_mtime:
            fs.setTimes(entries[name].getPath(), mtime, -1)


def reveal_own(spark: SparkSession, folder: str, path: str) -> None:
    """Rename a completed folder owned by this run to ``path``, publishing all its files at once."""
    _own_folders.remove(folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, path)[1]):
        raise OSError(f"Could not rename {folder} to {path}.")


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` if :func:`new_folder` allocated it in this run; otherwise do nothing."""
    if folder in _own_folders:
        fs, hadoop_path = _get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        _own_folders.discard(folder)


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first ``limit`` bytes of a file of any size."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Atomically create a small file, raising ``FileExistsError`` if ``path`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}.tmp"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
