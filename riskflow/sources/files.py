"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_entry_names(
    spark: SparkSession, directory: str, pattern: str = "*"
) -> set[str]:
    """Return entry names matching a glob pattern, or an empty set if the directory is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return {
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    }


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small UTF-8 file at exactly the given path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
