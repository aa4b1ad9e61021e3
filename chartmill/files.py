"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\\[\]{}*?,]", r"\\\g<0>", location)


def find_max_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the greatest name in a directory that matches a glob, without fetching every name."""
    file_system, glob_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    sorted_statuses = file_system.globStatus(glob_path)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def find(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Recursively yield the paths of files and directories whose names match a glob pattern."""

    def glob_statuses(glob: str):
        file_system, path = _resolve_path(spark, glob)
        return file_system.globStatus(path) or ()

    prefix = escape_glob(folder)
    while len(glob_statuses(f"{prefix}/*")):
        yield from (
            status.getPath().toString()
            for status in glob_statuses(f"{prefix}/{pattern}")
        )
        prefix += "/*"


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file using `create_file_atomically`."""
    create_file_atomically(spark, location, text.encode())


def create_file_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically via a temp file and rename. Never overwrites an existing file."""
    file_system, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory within one file system. The destination must not exist."""
    file_system, path = _resolve_path(spark, destination)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        _resolve_path(spark, source)[1], path
    ):
        raise OSError(f"{source} could not be moved to {destination}")


class NewPath:
    """An output path checked not to exist yet, so that cleanup cannot delete pre-existing data."""

    def __init__(self, spark: SparkSession, location: str):
        self._file_system, self._path = _resolve_path(spark, location)
        if self._file_system.exists(self._path):
            raise FileExistsError(location)

    def discard(self) -> None:
        """Delete the output that this run wrote to the path."""
        self._file_system.delete(self._path, True)


class TemporaryFolder:
    """A temporary directory under `parent`, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/chartmill-{uuid4().hex}"
        self._file_system, self._path = _resolve_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the temporary directory and its contents."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
