"""Write files with custom names, which Spark's built-in writers do not support."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.locations import Location


def write_named_files(files_df: DataFrame, folder: str) -> None:
    """Write each `body` to its `path` under `folder` from the executors.

    Requires a file system that Arrow supports: a mounted directory, HDFS, S3, Google Cloud Storage or Azure.
    Each file is published atomically, so task failures and duplicate attempts are safe.
    """
    target = Location(files_df.sparkSession, folder)
    target.make_folder()
    uri = re.sub("^s3[an]:", "s3:", target.uri())

    # Nested so that it is pickled by value and executors do not need this package installed.
    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for parent in set(map(posixpath.dirname, paths)):
                file_system.create_dir(parent)
            for path, body in zip(paths, batch["body"], strict=True):
                temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                file_system.move(temp_path, path)
            yield batch.select(["path"])

    binary_df = files_df.select("path", F.col("body").cast("binary"))
    binary_df.mapInArrow(write_batches, "path string").write.save(
        format="noop", mode="append"
    )
