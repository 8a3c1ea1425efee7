"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model is fitted on at most.
SAMPLE_ROWS = 20_000


def held_out(key: Column) -> Column:
    """True for the third of the ids whose labels no model may learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with a 0/1 ``label``, for at most ``rows`` labelled ids outside the held-out third.

    The ids with the smallest hashes are taken, so the sample stays the same from run to run. An id
    with labels of both kinds gets the one most of its rows have; null labels count as none.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    known = known.groupBy(F.col(id_col).alias("labelled_id")).agg((F.avg(label_col) >= 0.5).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    return docs.join(F.broadcast(known), F.col(id_col) == F.col("labelled_id")).drop("labelled_id")
