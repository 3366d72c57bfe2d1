"""Helpers for small text files on any file system that Spark supports: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within one file system, failing if `new_path` already exists."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target):
        raise FileExistsError(f"{new_path} was created by another writer.")
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
    temp_path = temp_path_for(path)
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def temp_path_for(path: str) -> str:
    """Return a unique hidden path in the same directory as `path`."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify `path` with Spark's default scheme and working directory, so it resolves the same on any machine."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
