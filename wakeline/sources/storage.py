"""File system helpers for local paths and ``s3://``, ``gs://``, ``abfs://`` or ``hdfs://`` URIs."""

import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

_REMOTE_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*)://(?P<authority>[^/]*)(?P<path>.*)", re.DOTALL
)
_LOCAL_SCHEME_PATTERN = re.compile(r"\Afile:(//)?")
# Spark reports a URI without a host, such as hdfs:///folder, as hdfs:/folder.
_HOSTLESS_URI_PATTERN = re.compile(r"\A([a-z][a-z0-9]+):/(?!/)")
_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_absolute(location: str | os.PathLike) -> str:
    """Normalize a location to an absolute path or URI without a trailing slash."""
    location = _HOSTLESS_URI_PATTERN.sub(
        r"\1:///", _LOCAL_SCHEME_PATTERN.sub("", os.fspath(location))
    )
    return (
        location.rstrip("/")
        if _REMOTE_URI_PATTERN.match(location)
        else os.path.abspath(location)
    )


def is_remote(location: str) -> bool:
    """Return whether a location is a remote storage URI rather than a local path."""
    return _REMOTE_URI_PATTERN.match(to_absolute(location)) is not None


def to_spark_path(location: str) -> str:
    """Return a fully qualified path that does not depend on Spark's default file system."""
    location = to_absolute(location)
    return location if _REMOTE_URI_PATTERN.match(location) else f"file:{location}"


def to_escaped_spark_path(location: str) -> str:
    """Return a Spark path with glob characters escaped, so that readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", to_spark_path(location))


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and the path within it."""
    location = to_absolute(location)
    uri_match = _REMOTE_URI_PATTERN.match(location)
    if uri_match is None:
        return fs.LocalFileSystem(), location
    scheme = _HADOOP_SCHEMES.get(uri_match["scheme"], uri_match["scheme"])
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{scheme}://{uri_match['authority']}/"
    )
    return filesystem, base_path.rstrip("/") + uri_match["path"]


def file_size(location: str) -> int | None:
    """Return a file's size in bytes, or None if there is no such file."""
    filesystem, path = resolve(location)
    info = filesystem.get_file_info(path)
    return info.size if info.is_file else None


def list_children(folder: str) -> list[fs.FileInfo]:
    """List a folder's immediate children, or return an empty list if it does not exist."""
    filesystem, path = resolve(folder)
    if filesystem.get_file_info(path).type != fs.FileType.Directory:
        return []
    return filesystem.get_file_info(fs.FileSelector(path))


def list_subfolders(folder: str) -> list[str]:
    """List the names of a folder's immediate subfolders."""
    return [child.base_name for child in list_children(folder) if not child.is_file]


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading its raw bytes."""
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


def make_folder(location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve(location)
    filesystem.create_dir(path)


def create_file(location: str) -> pa.NativeFile:
    """Open a file for writing, creating its parent folder if needed."""
    filesystem, path = resolve(location)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def move_file(source: str, target: str) -> None:
    """Move a file within the same file system."""
    filesystem, path = resolve(source)
    filesystem.move(path, resolve(target)[1])


def move_file_idempotent(source: str, target: str) -> None:
    """Move a file unless a previous task attempt has already moved it."""
    if file_size(source) is not None or file_size(target) is None:
        move_file(source, target)


@contextmanager
def atomic_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a failed task leaves no partial file at ``location``."""
    temp_location = posixpath.join(
        posixpath.dirname(location), f".{uuid.uuid4().hex}.part"
    )
    stream = create_file(temp_location)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem, path = resolve(temp_location)
        filesystem.delete_file(path)
        raise
    move_file(temp_location, location)


def read_json(location: str) -> dict | None:
    """Read a small JSON file, or return None if it is missing or empty."""
    if not file_size(location):
        return None
    with open_file(location) as stream:
        return json.loads(stream.read())


def write_json(location: str, content: dict) -> None:
    """Atomically write or overwrite a small JSON file."""
    with atomic_file(location) as stream:
        stream.write(json.dumps(content).encode())


@contextmanager
def work_folder(parent: str) -> Iterator[str]:
    """Create a uniquely named, hidden temporary folder and delete it on exit."""
    folder = f"{to_absolute(parent)}/_work-{uuid.uuid4().hex}"
    make_folder(folder)
    try:
        yield folder
    finally:
        filesystem, path = resolve(folder)
        filesystem.delete_dir(path)
