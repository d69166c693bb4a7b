"""Small file-system helpers over the Hadoop FileSystem of the session.

They work for any path Spark can write (local, HDFS, object stores), so the
version store below behaves the same on a laptop and on a cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of each data file of a table, which is a file or a folder of them."""
    fs, hpath = _fs_and_path(spark, path)
    files = [s for s in fs.listStatus(hpath) if not s.getPath().getName().startswith(("_", "."))]
    return sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in files)


def origin(spark: SparkSession, path: str) -> str:
    """What tells a table's data files from any others."""
    return hashlib.sha1("\n".join(data_files(spark, path)).encode()).hexdigest()


def size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total size of the Parquet files below a folder."""
    fs, hpath = _fs_and_path(spark, path)
    found, count, total = fs.listFiles(hpath, True), 0, 0
    while found.hasNext():
        status = found.next()
        if status.getPath().getName().endswith(".parquet"):
            count, total = count + 1, total + status.getLen()
    return count, total


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (metadata, markers), replacing nothing."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Only for folders that the caller made in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
