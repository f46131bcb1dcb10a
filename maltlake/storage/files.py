"""URI-based file system operations that work on both the driver and executors."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

from maltlake.errors import LakeError

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)",
    re.DOTALL,
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Object stores with a flat namespace, which do not support folder renames.
FLAT_STORES = ("s3", "gcs")

_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


class Entry(NamedTuple):
    """A directory entry: either a file, with its length in bytes, or a folder."""

    name: str
    is_folder: bool
    length: int


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return the fully qualified URI of ``path``. As in Spark, paths without a scheme use the default file system."""
    path = os.fspath(path)
    if not _URI.fullmatch(path):
        default_fs = _URI.fullmatch(spark.sql("SET fs.defaultFS").collect()[0]["value"])
        if default_fs["scheme"] != "file" and not posixpath.isabs(path):
            raise LakeError(f"{path!r} must be an absolute path or a URI")
        path = f"{default_fs['scheme']}://{default_fs['authority'] or ''}{posixpath.abspath(path)}"
    uri = _URI.fullmatch(path)
    return f"{uri['scheme']}://{uri['authority'] or ''}{uri['path'].rstrip('/')}"


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    return _get_file_type(uri) != FileType.NotFound


def is_folder(uri: str) -> bool:
    """Return whether ``uri`` is an existing folder."""
    return _get_file_type(uri) == FileType.Directory


def entries(folder: str) -> Iterator[Entry]:
    """Yield the direct children of ``folder`` in arbitrary order, or nothing if it does not exist.

    Mounted file systems are listed lazily. For other stores, Arrow loads the entire listing at once.
    """
    filesystem, path = _resolve_filesystem(folder)
    if filesystem.type_name != "local":
        for info in filesystem.get_file_info(FileSelector(path, allow_not_found=True)):
            yield Entry(info.base_name, info.type == FileType.Directory, info.size or 0)
    elif os.path.isdir(path):
        with os.scandir(path) as listing:
            for entry in listing:
                yield Entry(
                    entry.name,
                    entry.is_dir(),
                    entry.stat().st_size if entry.is_file() else 0,
                )


def walk(uri: str, include_hidden: bool = False) -> Iterator[str]:
    """Recursively yield the files at or under ``uri`` in arbitrary order. By default, skip files that Spark ignores."""
    if _get_file_type(uri) == FileType.File:
        yield uri
        return
    for entry in entries(uri):
        if include_hidden or not is_hidden(entry.name):
            yield from (
                walk(f"{uri}/{entry.name}", include_hidden)
                if entry.is_folder
                else [f"{uri}/{entry.name}"]
            )


def list_folder_names(folder: str, prefix: str = "") -> list[str]:
    """List the names of the direct subfolders of ``folder`` that start with ``prefix``, in code-point order."""
    return sorted(
        entry.name
        for entry in entries(folder)
        if entry.is_folder and entry.name.startswith(prefix)
    )


def make_folder(uri: str) -> None:
    """Create a folder and any missing parents."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path)


def read_bytes(uri: str) -> bytes:
    """Read an entire file as bytes."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.readall()


def write_bytes(uri: str, content: bytes) -> None:
    """Write a file, creating its parent folder if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path, compression=None) as stream:
        stream.write(content)


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads without loading it into memory."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def open_for_writing(uri: str) -> pa.NativeFile:
    """Open an output stream to a new file. The parent folder must already exist."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None)


def supports_atomic_rename(uri: str) -> bool:
    """Return whether the file system of ``uri`` can rename a folder atomically."""
    return _resolve_filesystem(uri)[0].type_name not in FLAT_STORES


def move(source: str, target: str) -> None:
    """Rename a file or folder. On a flat object store, a folder is moved file by file, with marker files last."""
    filesystem, source_path = _resolve_filesystem(source)
    _, target_path = _resolve_filesystem(target)
    if not supports_atomic_rename(source) and is_folder(source):
        for name in sorted((entry.name for entry in entries(source)), key=is_hidden):
            move(f"{source}/{name}", f"{target}/{name}")
    else:
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(source_path, target_path)


@contextmanager
def private_folder(parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit. The library never deletes anything else."""
    folder = f"{parent}/{generate_unique_name()}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    try:
        yield folder
    finally:
        filesystem.delete_dir(path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def parquet_schema(uri: str) -> pa.Schema:
    """Read the schema from a Parquet file's footer."""
    filesystem, path = _resolve_filesystem(uri)
    return pq.read_schema(path, filesystem=filesystem)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    parts = _URI.fullmatch(uri)
    root_uri = f"{_ARROW_SCHEMES.get(parts['scheme'], parts['scheme'])}://{parts['authority'] or ''}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, base_path.rstrip("/") + parts["path"]


def _get_file_type(uri: str) -> FileType:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).type
