"""Exact-size seeded sampling per group without gathering a group in one task.

Each row gets a sort key from a seeded hash of its id: a uniform draw for
plain sampling, or an Efraimidis-Spirakis key ``-ln(u) / weight`` for
popularity-weighted sampling (the k smallest keys are a weighted sample
without replacement, drawn in key order). The k smallest keys per group are
found with a histogram of the keys: bucket counts per group are small and
independent of the data size, a running sum over them finds the bucket where
the k-th key falls, rows below it are kept outright, and only that one bucket
is ranked row by row. Hot groups therefore never sit in a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import rank_within

HIST_BUCKETS = 1 << 20
#: One-row-per-group tables of at most so many groups are broadcast.
BROADCAST_GROUPS = 100_000
_MANTISSA = float(1 << 53)


def seeded_uniform(seed: int, *cols: Column) -> Column:
    """A draw in (0, 1) from a seeded hash of the given columns; stable under retries."""
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") + F.lit(0.5)) / F.lit(_MANTISSA)


def weighted_key(u: Column, weight: Column) -> Column:
    """Efraimidis-Spirakis key: smaller keys are drawn first."""
    return -F.log(u) / weight.cast("double")


def smallest_per_group(df: DataFrame, group: str, key: str, k_col: str,
                       lo: float = -60.0, hi: float = 60.0, groups: int | None = None) -> DataFrame:
    """Rows holding the ``k_col`` smallest ``key`` values of each group (all rows if fewer).

    Keys are bucketed on a log scale between ``exp(lo)`` and ``exp(hi)``. With the number of ``groups`` known
    and small, their edges are broadcast, so that no row is shuffled by its group.
    """
    width = (hi - lo) / HIST_BUCKETS
    logk = F.log(F.greatest(F.col(key), F.lit(math.exp(lo))))
    bucket = F.least(F.floor((logk - F.lit(lo)) / F.lit(width)), F.lit(HIST_BUCKETS - 1)).cast("long")
    tagged = df.withColumn("_bucket", bucket)
    hist = tagged.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"), F.first(k_col).alias("_k"))
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_cnt").over(running))
    # The bucket holding the k-th key, and how many of its rows are needed.
    edge = (hist.where(F.col("_cum") >= F.col("_k"))
            .groupBy(group).agg(F.min_by(F.struct("_bucket", (F.col("_k") - F.col("_cum") + F.col("_cnt")).alias("_need")),
                                         F.col("_bucket")).alias("_e"))
            .select(group, F.col("_e._bucket").alias("_edge"), F.col("_e._need").alias("_need")))
    joined = tagged.join(F.broadcast(edge) if groups is not None and groups <= BROADCAST_GROUPS else edge, group, "left")
    below = joined.where(F.col("_edge").isNull() | (F.col("_bucket") < F.col("_edge")))
    at = joined.where(F.col("_bucket") == F.col("_edge"))
    at = at.withColumn("_r", rank_within([group], [F.col(key), F.col("_bucket")])).where(F.col("_r") <= F.col("_need"))
    cols = df.columns
    return below.select(*cols).unionByName(at.select(*cols))
