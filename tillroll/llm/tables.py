"""Reading the text tables, and keeping intermediate ones where all executors see them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_subdir

#: What separates words: space and the ASCII controls from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"

#: What Spark hands to a Python worker at once. Its own default lets each worker hold 64 MB of texts several times over.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have texts reach Python workers in small batches, unless the session sets their size itself."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet table ``name`` of ``folder``, by Spark's reader alone, so that any store will do."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], object]]:
    """The rows of ``df``, written once and read again, and a function that removes them early.

    The table goes to a new folder under ``spark.checkpoint.dir``. Later steps read
    the files, so a lost executor costs no recomputation of what stands before.
    Spark's driver removes the folder when it ends.
    """
    spark = df.sparkSession
    bound_batches(spark)
    folder = checkpoint_subdir(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder), lambda: files.delete(path, True)


def kept(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, stored until Spark's driver ends."""
    return stored(df, name)[0]


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A 64-bit key of a row's id and text: rows share it only if they repeat both."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column of ``taken`` has it."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name
