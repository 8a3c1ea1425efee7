"""What each document filter removes, in every order that the filters could run in.

Filters overlap: what one removes depends on those before it. A document fails some set of
the filters, its mask, and in each order the first filter of the mask removes it. So each of the 32 masks
stands for one outcome at each of the 600 steps that 120 orders of five filters have. A mask is mapped to one big
integer with a 64-bit counter for each step, set to 1 where documents with this mask go. The
sum of these integers over a part of the corpus holds all 600 counts at once, and no
counter can reach the next one.

Only counts per part and mask are summed that way. They are combined before the shuffle, so
neither a part nor a text that makes up much of the corpus is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import BLANKS, kept, read

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
#: Too short, repetitive, shouted, with symbols, and a copy of an earlier document.
FILTERS = "ABCDE"
COPY = FILTERS.index("E")

ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTER_BYTES = 8


def text_mask(text: Column) -> Column:
    """The filters but the last that a text fails, as bits."""
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [F.size(words) < MIN_WORDS,
             100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
             100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
             text.rlike(SYMBOLS)]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def mask_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents, good ones and toxic ones for each ``part`` and ``mask`` of failed filters.

    A document is a copy if a smaller id has the very same text anywhere in the table. Rows without an id are
    not compared with others. A null text is an empty one and a null part an empty name. A document is good or
    toxic if any of its labels says so.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         text_mask(text).alias("mask"), F.sha2(text, 256).alias("sha"))
    # Rows without an id have no labels to meet; the lot spreads them.
    judged = judged.withColumn("lot", F.when(F.col("id").isNull(), F.xxhash64("sha")).otherwise(F.lit(0).cast("long")))
    marks = labels.groupBy(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("lot")).agg(
        *[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = judged.join(marks, ["id", "lot"], "left").na.fill(0, ["good", "toxic"])

    # A text that many documents share is down to a few rows here before it is shuffled.
    kind = ["sha", "part", "mask", "good", "toxic"]
    rows = rows.groupBy("id", "lot", *kind).agg(F.count(F.lit(1)).alias("rows"))
    texts = kept(rows.groupBy(*kind).agg(
        F.sum("rows").alias("n"), F.min("id").alias("first"), F.coalesce(F.min_by("rows", "id"), F.lit(0)).alias("at_first"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("rows"))), F.lit(0)).alias("unnamed")), "judged-texts")
    firsts = texts.groupBy("sha").agg(F.min("first").alias("first_of_all"))
    originals = F.col("unnamed") + F.when(F.col("first") == F.col("first_of_all"), F.col("at_first")).otherwise(0)
    split = F.inline(F.array(F.struct(F.col("mask"), originals.alias("documents")),
                             F.struct((F.col("mask") + (1 << COPY)).alias("mask"), (F.col("n") - originals).alias("documents"))))
    return (texts.join(firsts, "sha").select("part", "good", "toxic", split).groupBy("part", "mask")
            .agg(F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("good")).alias("good"),
                 F.sum(F.col("documents") * F.col("toxic")).alias("toxic")))


def packed_outcomes(mask: int) -> int:
    """A counter for each step of each order, 1 where a document that fails the filters of ``mask`` is removed."""
    total = 0
    for i, order in enumerate(ORDERS):
        removed = next((k for k, f in enumerate(order) if mask >> FILTERS.index(f) & 1), None)
        if removed is not None:
            total += 1 << 8 * COUNTER_BYTES * (i * len(FILTERS) + removed)
    return total


OUTCOMES = [packed_outcomes(mask) for mask in range(1 << len(FILTERS))]


def unpacked(counts: Iterable[tuple[int, int]]) -> np.ndarray:
    """Documents removed in each order at each step, from pairs of mask and number of documents."""
    total = sum(OUTCOMES[mask] * int(n) for mask, n in counts)
    raw = total.to_bytes(COUNTER_BYTES * len(FILTERS) * len(ORDERS), "little")
    return np.frombuffer(raw, "<i8").reshape(len(ORDERS), len(FILTERS))


def _steps(part: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part, from its 32 masks at most."""
    removed, good, toxic = (unpacked(zip(part["mask"], part[c])) for c in ("documents", "good", "toxic"))
    which = np.array([[FILTERS.index(f) for f in order] for order in ORDERS])

    def by_filter(values: np.ndarray, where: np.ndarray) -> np.ndarray:
        return np.bincount(which[where], weights=values[where], minlength=len(FILTERS)).astype(np.int64)

    step = np.broadcast_to(np.arange(len(FILTERS)), which.shape)
    # A filter that runs first removes all that fail it, one that runs last only those that nothing else fails.
    alone = len(ORDERS) // len(FILTERS)
    failing, unique = by_filter(removed, step == 0) // alone, by_filter(removed, step == len(FILTERS) - 1) // alone
    columns = {"step": step + 1, "kept": part["documents"].sum() - removed.cumsum(axis=1), "removed": removed,
               "redundant": failing[which] - removed, "unique_fails": unique[which], "good_lost": good, "toxic_lost": toxic,
               "shapley": by_filter(removed, step >= 0)[which]}
    out = pd.DataFrame({name: values.ravel() for name, values in columns.items()})
    out.insert(0, "filter_order", np.repeat(ORDERS, len(FILTERS)))
    out.insert(0, "part", part["part"].iloc[0])
    return out


def order_effects(counts: DataFrame) -> DataFrame:
    """One row per part, order and step, zeros included, from the counts per part and mask.

    ``kept`` documents are left after the step and ``removed`` ones go at it; ``redundant`` ones would fail its filter, but are
    gone already. ``unique_fails`` fail no other filter. ``shapley`` sums what the filter removes over all orders;
    divided by their number, it is the filter's fair share of all removals.
    """
    counters = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    schema = f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in counters)}"
    return counts.groupBy("part").applyInPandas(_steps, schema)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The effects of five document filters in each order, for each language."""
    return order_effects(mask_counts(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")))
