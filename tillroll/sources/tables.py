"""Reading and writing the retail tables.

Tables are Parquet by default (one folder or file per table). CSV is read as
all-text columns with a header, the form crawled listings and receipt exports
arrive in, and written with a header in a fixed column order.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.sources import fs


class MissingColumnsError(ValueError):
    """A table lacks columns a job needs; the message names them."""


def require_columns(df: DataFrame, required: Iterable[str], table: str = "input") -> None:
    """Fail with the names of required columns that the table lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table} is missing required column(s): {', '.join(missing)}")


def require_any(df: DataFrame, options: Sequence[str], table: str = "input") -> str:
    """Return the first present column among ``options``; fail naming them all."""
    for c in options:
        if c in df.columns:
            return c
    raise MissingColumnsError(f"{table} needs one of the columns: {', '.join(options)}")


def table_path(base_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """Location of table ``name`` under ``base_dir`` (``name.parquet`` or ``name``).

    With a session the test goes through Hadoop's FileSystem, so it also
    holds for HDFS or object-store folders.
    """
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if spark is not None:
        return candidate if fs.exists(spark, candidate) else os.path.join(base_dir, name)
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


SPREAD_MIN_BYTES = 256 << 10
#: Bytes on disk that one task groups when a table is read by key; they take some ten to twenty times as much memory.
KEYED_BYTES = 4 << 20


def read_table(spark: SparkSession, base_dir: str, name: str, file_order: bool = False,
               spread_out: bool | None = None, by: str | None = None) -> DataFrame:
    """Read Parquet table ``name`` from ``base_dir``.

    ``file_order`` adds a ``_row_order`` column (file path, row index) taken
    from the scan. ``spread_out`` spreads a table that arrives in fewer
    partitions than there are cores (see ``spread``); by default this is done
    for tables of at least ``SPREAD_MIN_BYTES`` on disk, so a large table
    stored as one file does not run its text cleanup on one core while tiny
    lookup tables are left alone.

    With ``by``, rows with the same value of that column come in the same
    partition, so grouping by it needs no further shuffle. The number of
    partitions grows with the table, so what a task sorts or hashes does not.
    The column must not have a value that holds a large share of all rows.
    """
    path = table_path(base_dir, name, spark)
    df = spark.read.parquet(path)
    if file_order:
        df = with_file_order(df)
    want = spark.sparkContext.defaultParallelism
    if by:
        size = fs.total_bytes(spark, path)
        return df.repartition(max(want, -(-size // KEYED_BYTES)), by) if size >= SPREAD_MIN_BYTES else df
    if spread_out is None:
        # Sizing lists the files, so it is only done when the scan is narrow.
        spread_out = df.rdd.getNumPartitions() < want and fs.total_bytes(spark, path) >= SPREAD_MIN_BYTES
    return spread(df, want) if spread_out else df


def with_file_order(df: DataFrame, name: str = "_row_order") -> DataFrame:
    """Add a column that sorts rows in file order (file path, then row index).

    It comes from the Parquet scan's hidden metadata, so it is deterministic
    when a task is retried and needs no shuffle.
    """
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("f"),
                                        F.col("_metadata.row_index").alias("r")))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table over at least as many partitions as the cluster has cores.

    A table that arrives in fewer partitions (one small file, one row group)
    would run every downstream map task on one core; large scans already
    have enough partitions and are returned unchanged.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_csv_text(spark: SparkSession, paths: str | Sequence[str], multiline: bool = False,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Read one or more headered UTF-8 CSV files as one all-text table.

    A byte-order mark is dropped. Files with different headers are unioned by
    column name; missing columns become null. A missing file is an error.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    frames = []
    for p in path_list:
        reader = (spark.read.option("header", True).option("escape", '"')
                  .option("multiLine", multiline).option("encoding", "UTF-8")
                  .option("inferSchema", False))
        frames.append(reader.csv(p))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    out = out.toDF(*[c.lstrip("\ufeff") for c in out.columns])
    if columns:
        out = out.select([F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c)
                          for c in columns])
    return out


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def as_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every listed column as text; a column the table lacks becomes null text."""
    return df.select([(F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string")).alias(c)
                      for c in columns])


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None,
              mode: str = "overwrite") -> None:
    """Write a headered UTF-8 CSV folder with a fixed column order.

    Array columns are joined with ``, ``; leading and trailing blanks in
    values are kept. Overwrite mode makes a rerun after a failure replace
    partial output instead of duplicating it.
    """
    cols: list[Column] = []
    for field in df.select(*(columns or df.columns)).schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "array":
            c = F.array_join(c, ", ")
        elif field.dataType.typeName() not in ("string",):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    (df.select(cols).write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] | None = None) -> None:
    """Write a Parquet table; overwrite keeps reruns idempotent."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
