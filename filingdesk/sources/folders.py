"""Directory utilities for the Hadoop file system that Spark is configured to use."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. Jobs only delete managed directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        make_folder(spark, self.path)

    def remove(self, first: str = "") -> None:
        """Delete the directory recursively.

        The entry ``first`` is deleted before the rest, so a partial delete cannot leave it behind.
        """
        for path in (f"{self.path}/{first}", self.path):
            fs, hadoop_path = _get_filesystem_and_path(self.spark, path)
            fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return [entry.getPath().getName() for entry in entries]


def replace_suffixes(spark: SparkSession, path: str, old: str, new: str) -> None:
    """Change file suffixes in an output directory from ``old`` to ``new`` to match their format."""
    for name in list_folder(spark, path):
        if name.endswith(old):
            fs, source = _get_filesystem_and_path(spark, f"{path}/{name}")
            _, target = _get_filesystem_and_path(
                spark, f"{path}/{name.removesuffix(old)}{new}"
            )
            if not fs.rename(source, target):
                raise OSError(f"cannot rename {name} in {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path that may be relative or lack a scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
