"""File system utilities built on the Hadoop FileSystem API, so they work with any location Spark can read."""

import uuid

from pyspark.sql import SparkSession


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. The library only deletes folders created through this class."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_part(self, name: str) -> None:
        """Delete the named subfolder recursively."""
        self._system.delete(self._location.suffix(f"/{name}"), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a glob."""
    return count_matches(spark, pattern) > 0


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def supports_non_ascii_names(spark: SparkSession, path: str) -> bool:
    """Return whether non-ASCII names are supported under ``path``. On a local disk this depends on the JVM locale."""
    is_local = _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"
    return (
        not is_local
        or _get_java_class(spark, "java.lang.System").getProperty("sun.jnu.encoding")
        == "UTF-8"
    )


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist, but its parent must."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}.")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
