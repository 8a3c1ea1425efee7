"""File-system calls through Hadoop's FileSystem API.

Jobs that keep a version marker or look for earlier stream output must work
the same on a local disk, HDFS or an object store, so they go through the
FileSystem of the session's Hadoop configuration rather than Python's ``os``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder tree); 0 if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def child_names(spark: SparkSession, path: str, dirs_only: bool = True) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory() or not dirs_only]


def read_text(spark: SparkSession, path: str) -> str | None:
    """The UTF-8 content of a small file, or None if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        raw = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(raw).decode("utf-8")


def write_text_replacing(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file by writing a sibling and renaming it over ``path``.

    Readers see the old content or the new one, never a partial file; on
    stores without atomic rename the window is the delete-then-rename gap.
    """
    fs, hpath = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath):
        fs.delete(hpath, False)
    fs.rename(tmp, hpath)
