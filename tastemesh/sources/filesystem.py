"""Hadoop FileSystem utilities for operations that Spark's readers and writers don't provide."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import unquote
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


def _open(spark: SparkSession | SparkContext, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def create_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _open(spark, path)
    filesystem.mkdirs(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.isFile(hadoop_path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the byte size of a file from `DataFrame.inputFiles`. Sizes are cached, so use them for planning only."""
    return _cached_file_size(spark.sparkContext, unquote(uri))


@lru_cache(maxsize=10_000)
def _cached_file_size(context: SparkContext, path: str) -> int:
    filesystem, hadoop_path = _open(context, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def folder_size(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise OSError if the target exists or the rename fails."""
    filesystem, source = _open(spark, path)
    target = _open(spark, new_path)[1]
    if filesystem.exists(target) or not filesystem.rename(source, target):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = _open(spark, pattern)
    return len(filesystem.globStatus(hadoop_path) or []) > 0


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in `parent` that contain a `_SUCCESS` marker."""
    filesystem, pattern = _open(spark, f"{escape_glob(parent)}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(pattern) or []
    )


def rename_file_extensions(
    spark: SparkSession, folder: str, old_extension: str, new_extension: str
) -> None:
    """Change the extension of non-empty Spark output files in a folder to match their actual format."""
    filesystem, hadoop_path = _open(spark, folder)
    statuses = filesystem.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if (path := status.getPath().toString()).endswith(
            old_extension
        ) and status.getLen():
            rename(spark, path, path.removesuffix(old_extension) + new_extension)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in `parent` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/tastemesh-{uuid4().hex}"
    filesystem, hadoop_path = _open(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder in `parent` that is deleted when the `with` block exits."""
    path = create_temp_folder(spark, parent)
    filesystem, hadoop_path = _open(spark, path)
    try:
        yield path
    finally:
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    filesystem, hadoop_path = _open(spark, path)
    target = filesystem.makeQualified(hadoop_path)
    temp_path = hadoop.Path(target.getParent(), f".draft-{uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), filesystem.getConf()).rename(
        temp_path, target, options
    )
