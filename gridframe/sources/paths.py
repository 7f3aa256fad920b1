"""Path utilities for any file system that Spark can read."""

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _visible_path_parts(spark: SparkSession, statuses, depth: int) -> list[list[str]]:
    """Return the last `depth` components of each path, skipping paths where Spark treats any of those as hidden.

    All paths are transferred from the JVM in a single call.
    """
    hadoop_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(hadoop_paths).mkString("\n")
    path_parts = (path.split("/")[-depth:] for path in joined_paths.splitlines())
    return [
        names
        for names in path_parts
        if not any(name.startswith(("_", ".")) for name in names)
    ]


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the folder entries that Spark does not treat as hidden. Return an empty list if the folder is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        name
        for (name,) in _visible_path_parts(
            spark, file_system.listStatus(hadoop_path), 1
        )
    ]


def list_files_by_folder(spark: SparkSession, parent: str) -> dict[str, list[str]]:
    """Return the sorted names of the visible files in each immediate subfolder of `parent`."""
    file_system, pattern = _resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent) + "/*/*"
    )
    files = {}
    for folder, name in sorted(
        _visible_path_parts(spark, file_system.globStatus(pattern), 2)
    ):
        files.setdefault(folder, []).append(name)
    return files
