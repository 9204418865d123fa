"""Small file-system queries through Hadoop's FileSystem API.

Works for any storage Spark can write to (local disk, HDFS, object stores),
so state folders on shared storage are handled the same way as local ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet; it appears complete or not at all."""
    fs, hpath = _fs_and_path(spark, path)
    _, half = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(half, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(hpath) or not fs.rename(half, hpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file as a whole."""
    return spark.read.text(path, wholetext=True).first()[0]
