"""File-system calls through Hadoop's FileSystem API, so paths work on HDFS, object stores and local disks."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file; False, and nothing changed, when the path is taken.

    Of several callers at once exactly one succeeds.  Others may see the file
    empty for the moment until its text is written.
    """
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p.getParent())
    if fs.getScheme() == "file":  # Hadoop's local file system checks and creates in two steps
        if not spark.sparkContext._jvm.java.io.File(p.toUri().getPath()).createNewFile():
            return False
        out = fs.create(p, True)
    else:
        try:
            out = fs.create(p, False)
        except Py4JJavaError as error:
            if fs.exists(p):
                return False
            raise error
    out.write(bytearray(text, "utf-8"))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files in ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(".")]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (staging tables, failed uncommitted versions)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
