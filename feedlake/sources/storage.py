"""File system operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import secrets
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from fnmatch import fnmatchcase

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    length,
    lit,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_APPLICATION_ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
_WRITER_ARTIFACT_PATTERNS = ("_SUCCESS", "_temporary", ".spark-staging-*")

_OWNED_FOLDERS: set[str] = set()


class StoragePath:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._store.makeQualified(self._path).toString()

    def matches_anything(self) -> bool:
        """Return whether this path, as a glob pattern, matches any file or folder."""
        return bool(self._store.globStatus(self._path))

    def matching_names(self) -> list[str]:
        """Expand this path as a glob pattern and return the base names of the matches."""
        return [
            status.getPath().getName()
            for status in self._store.globStatus(self._path) or []
        ]

    def children_like(self, pattern: str) -> list[str]:
        """Return the names of the files directly in this folder that match a glob pattern."""
        statuses = self._store.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        return [status.getPath().getName() for status in statuses if status.isFile()]

    def text(self) -> str:
        """Read a small file as text."""
        with closing(self._store.open(self._path)) as input_stream:
            return bytes(input_stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._hadoop.Path(
            self._path.getParent(), f".{secrets.token_hex(8)}"
        )
        with closing(self._store.create(temp_path, False)) as output_stream:
            output_stream.write(text.encode())
        if self.exists() or not self._store.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def create_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._store.create(self._path, False).close()

    def create_folder(self) -> None:
        self._store.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri())
        self.create_folder()
        self._store.deleteOnExit(self._path)

    @contextmanager
    def passing_folder(self) -> Iterator[None]:
        """Create a temporary folder that is deleted when the context exits."""
        self.create_temporary_folder()
        try:
            yield
        finally:
            self._store.delete(self._path, True)
            self._store.cancelDeleteOnExit(self._path)

    def note_as_own(self) -> None:
        """Register the folder as created by this application."""
        _OWNED_FOLDERS.add(self.uri())

    def remove_if_own(self) -> None:
        """Delete the folder only if it is registered as created by this application."""
        if self.uri() in _OWNED_FOLDERS:
            _OWNED_FOLDERS.remove(self.uri())
            self._store.delete(self._path, True)


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_relative_path(folder_uri: str, file_uri: Column) -> Column:
    """Convert Spark's percent-encoded file URI to a decoded path relative to an ancestor folder."""
    normalized_uri = replace(file_uri, lit(":///"), lit(":/"))
    folder_prefix = substring_index(
        normalized_uri, "/", folder_uri.replace(":///", ":/").count("/") + 1
    )
    relative_path = substr(normalized_uri, length(folder_prefix) + 2)
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return when(file_uri.contains("%"), decoded_path).otherwise(relative_path)


def resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Return the source path for a file stream, which accepts a single file only as a glob."""
    if not StoragePath(spark, path).is_file():
        return path
    folder, _, name = path.rpartition("/")
    return f"{folder or '.'}/{{{name}}}"


def require_safe_overwrite(spark: SparkSession, destination: str, pattern: str) -> None:
    """Raise if the destination holds anything but writer artifacts and output matching the pattern."""
    if StoragePath(spark, destination).is_file():
        raise FileExistsError(f"{destination} is a file, not an output folder")
    for name in StoragePath(spark, f"{escape_glob(destination)}/*").matching_names():
        if not any(
            fnmatchcase(name, allowed)
            for allowed in (pattern, *_WRITER_ARTIFACT_PATTERNS)
        ):
            raise FileExistsError(
                f"{destination} holds {name}, which is no earlier output"
            )


def require_disjoint_paths(spark: SparkSession, source: str, destination: str) -> None:
    """Raise if the paths overlap, since overwriting the destination could delete source files."""
    outer_uri, inner_uri = sorted(
        StoragePath(spark, path).uri().rstrip("/") + "/"
        for path in (source, destination)
    )
    if inner_uri.startswith(outer_uri):
        raise ValueError(f"the destination {destination} overlaps the source {source}")


def bulk_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which readers and streams list files with one task per core.

    By default Spark launches a listing task per input path, which for small files costs more than
    reading them.
    """
    return _temporary_conf_default(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def isolated_staging(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which an append commits only the output of its own tasks.

    By default all jobs share one staging folder under the destination, so an append also commits
    any files left there by a killed job.
    """
    return _temporary_conf_default(
        spark, _APPLICATION_ATTEMPT_ID_KEY, secrets.randbelow(2**31 - 1) + 1
    )


def unsorted_writes(
    spark: SparkSession, max_writers: int = 8
) -> AbstractContextManager:
    """Return a context in which tasks that write to only a few partitions skip the sort.

    By default a task sorts all of its rows by partition before writing. With concurrent writers,
    it sorts only the rows that remain once it has encountered ``max_writers`` partitions.
    """
    return _temporary_conf_default(spark, _MAX_CONCURRENT_WRITERS_KEY, max_writers)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: int
) -> Iterator[None]:
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)
