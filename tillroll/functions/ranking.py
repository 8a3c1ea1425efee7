"""Ordering helpers: ranked top-k lists and dense ids over large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a rank from 1 (all rows if ``k`` is None).

    With ``k`` set Spark plans a TakeOrderedAndProject, so only ``k`` rows per
    partition travel. The order must end with a unique key so ties are fixed.
    Without ``k`` the input must be small (a report over a bounded table).
    """
    body = df.orderBy(*order).limit(k) if k is not None else df
    return body.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def rank_within(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """Row number from 1 within each group, as a bigint."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order)).cast("long")


def dense_index(df: DataFrame, order: Sequence[Column], name: str = "id", start: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Number rows consecutively by a total order without one-partition windows.

    Rows are range-partitioned on the order and sorted inside each partition;
    a row's number is its position within the partition plus the sizes of all
    earlier partitions. Only one row per partition reaches the small offset
    table, so this scales to dimensions of any size. The order must be total
    (end with a unique key) for the numbering to be deterministic.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # The input is read by the range sampler and by the shuffle, and the
    # sorted partitions by the size count and the join: cache both.
    ordered = df.persist().repartitionByRange(max(1, n), *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).persist()
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out = ordered.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + F.lit(start)).cast("long"))
    return out.drop("_pid", "_pos", "_off")


def rank_in_large_groups(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Rank rows from 1 within each group by a total order, where one group may hold most rows.

    All rows are numbered group by group, so that no task needs a whole group; a group's first number is then taken off.
    """
    numbered = dense_index(df, [F.col(group), *order], name="_number").persist()
    first = numbered.groupBy(group).agg(F.min("_number").alias("_first"))
    return (numbered.join(first, numbered[group].eqNullSafe(first[group])).drop(first[group])
            .withColumn(name, F.col("_number") - F.col("_first") + 1).drop("_number", "_first"))
