"""Lightweight metadata operations on the Hadoop file system that Spark resolves for a path."""

import uuid
from collections.abc import Iterator
from functools import cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Writer option that skips the `_SUCCESS` marker, for output known to be complete without it.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple[Any, Any]:
    """Return the Hadoop `Path` class and the application's Hadoop configuration."""
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


class Location:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self.hadoop_path = self._path_class(path)
        self.file_system = self.hadoop_path.getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including scheme and host."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getPath()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return (
            self.exists() and self.file_system.getFileStatus(self.hadoop_path).isFile()
        )

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """List the directory's entry names. Return an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def files(self) -> list[str]:
        """Recursively list relative file paths. Return an empty list if the directory does not exist."""

        def walk(directory: Any, prefix: str) -> Iterator[str]:
            entries = self.file_system.listStatus(directory)
            for entry in (entries[index] for index in range(len(entries))):
                path = entry.getPath()
                name = prefix + path.getName()
                yield from walk(path, f"{name}/") if entry.isDirectory() else [name]

        return sorted(walk(self.hadoop_path, "")) if self.exists() else []

    def hidden_files(self) -> list[str]:
        """List relative paths of files that Spark ignores because a path component starts with `_` or `.`.

        Globbing runs in the JVM, one level at a time, so only hidden entries are transferred to Python.
        """
        root = self.absolute_path().rstrip("/")
        glob_prefix = self.path
        hidden_paths = []
        while len(
            self.file_system.globStatus(self._path_class(f"{glob_prefix}/*")) or ()
        ):
            entries = self.file_system.globStatus(
                self._path_class(f"{glob_prefix}/[_.]*")
            )
            for entry in (entries[index] for index in range(len(entries))):
                name = entry.getPath().toUri().getPath()[len(root) + 1 :]
                child = Location(self.spark, f"{self.path}/{name}")
                hidden_paths += (
                    [f"{name}/{file}" for file in child.files()]
                    if entry.isDirectory()
                    else [name]
                )
            glob_prefix += "/*"
        return hidden_paths

    def move_unless_moved(self, target: "Location") -> None:
        """Move the file or directory to `target`. No-op if `target` exists, so retries are idempotent."""
        if not target.exists():
            self.file_system.mkdirs(target.hadoop_path.getParent())
            if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
                raise OSError(f"cannot move {self.path} to {target.path}")

    def delete(self) -> None:
        """Recursively delete the path if it exists. Use only on paths created by the current run."""
        self.file_system.delete(self.hadoop_path, True)

    def greatest_number(self, default: int) -> int:
        """Return the highest log entry number in the directory, ignoring extensions, or `default` if none."""
        stems = (name.partition(".")[0] for name in self.names())
        return max((int(stem) for stem in stems if stem.isdigit()), default=default)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write the file atomically by renaming a temporary file. The target must not already exist."""
        parent_dir = self.hadoop_path.getParent().toString()
        temp_file = Location(self.spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(
            temp_file.hadoop_path, self.hadoop_path
        ):
            raise FileExistsError(
                f"another job has written {self.path} in the meantime"
            )
