"""Removal of long passages that occur more than once, by refining buckets of suffixes.

Every text position where a window of ``length`` bytes starts is a suffix. Equal windows
are found as a suffix sorter by bucket pointers finds them, to the depth of one window:

* Suffixes start in buckets by a q-gram. All suffixes that a window of text can
  reach agree on the q-gram with the smallest hash in it, so one bucket entry stands
  for the whole run of neighbouring windows that share it.
* A bucket with one entry is finished: its windows occur once. The others are
  refined by identifiers of the text at later offsets. An entry whose identifier repeats
  is finished too; one of its class stays as a witness for the rest.
* What is left is split into shorter runs, whose buckets are derived from the ones
  they came from, down to single windows.

Identifiers are 64-bit hashes, so that no step needs the rank of a suffix
among all others. Runs are counted with partial sums; no task holds a whole bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bloom import bits_of, with_hit
from tillroll.llm.bytehash import RangeHasher, encode, encoded_groups, mix
from tillroll.llm.tables import free_name, kept, read, row_key

LENGTH = 400
#: Windows in a run after the first and the second split.
SPLITS = (16, 1)
#: Bytes of a text that are hashed at a time; longer texts go in steps.
STEP = 1 << 22

_POSITION = np.uint64((1 << 24) - 1)
_RUNS = "row long, first int, last int, at int, bucket long, id long, twice boolean, later boolean"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima over blocks of that width."""
    n = len(x) - width + 1
    full = np.concatenate([x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(full, axis=1).ravel()
    back = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def first_runs(data: np.ndarray, length: int) -> np.ndarray:
    """Runs of windows by their common q-gram: first and last start, q-gram's place, bucket, identifier."""
    out = []
    for base in range(0, len(data) - length + 1, STEP):
        part = data[base:base + STEP + length - 1]
        hasher, q = RangeHasher(part), max(1, length // 4)
        grams = hasher.windows(q)
        keys = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        at = (_sliding_min(keys, length - q + 1) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:], len(at)] - 1
        at = at[first]
        ids = mix(hasher.ranges(first, last + length) + (at - first).astype(np.uint64))
        out.append(np.stack([first + base, last + base, at + base, grams[at].view(np.int64), ids.view(np.int64)], axis=1))
    return np.concatenate(out) if out else np.zeros((0, 5), np.int64)


def split_runs(data: np.ndarray, runs: np.ndarray, width: int, length: int) -> np.ndarray:
    """Cut runs (first, last, at, bucket) where the distance to the q-gram passes a multiple of ``width``.

    A part's bucket is refined by the bytes that all windows of its stretch have in common. So
    windows around an edit, which share a q-gram with the unedited text but no more, end here.
    """
    first, last, at, bucket = runs.T
    low = (at - last) // width
    counts = (at - first) // width - low + 1
    of = np.repeat(np.arange(len(runs)), counts)
    part = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + low[of]
    at = at[of]
    start, end = np.maximum(first[of], at - part * width - width + 1), np.minimum(last[of], at - part * width)
    hasher, common = RangeHasher(data), at - part * width
    buckets = mix(hasher.ranges(common, common - width + 1 + length)
                  + mix(bucket[of].view(np.uint64) + mix(part.astype(np.uint64) + np.uint64(width << 32))))
    ids = mix(hasher.ranges(start, end + length) + mix(buckets + (at - start).astype(np.uint64)))
    return np.stack([start, end, at, buckets.view(np.int64), ids.view(np.int64)], axis=1)


def _frame(keys: Sequence[int], found: Sequence[np.ndarray]) -> pd.DataFrame:
    """Runs as a table, with whether the text has the run ``twice`` and whether it is a ``later`` copy there."""
    rows = np.concatenate(found) if found else np.zeros((0, 5), np.int64)
    out = pd.DataFrame({"row": np.repeat(np.array(keys, np.int64), [len(f) for f in found])})
    for i, name in enumerate(("first", "last", "at", "bucket", "id")):
        out[name] = rows[:, i].astype(np.int32 if i < 3 else np.int64)
    return out.assign(twice=out.duplicated(["row", "id"], keep=False), later=out.duplicated(["row", "id"]))


def _with_text_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Key, text and array ``runs`` of the documents that have some. Others are left out before the shuffle."""
    hit = with_hit(docs, "row", kept(bits_of(runs, "row"), "rows-with-runs"), "hit")
    return hit.where("hit").drop("hit").join(runs, "row")


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs whose windows all occur elsewhere too, and those that must be split to tell.

    Runs that their own text repeats, as lists and tables do hundreds of times, are found without a
    shuffle; the first of them stands for all before the other texts.
    """
    own, runs = runs.where("twice"), runs.where("not later").drop("twice", "later")
    buckets = kept(runs.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).where("n > 1"), "buckets")
    shared = kept(runs.join(buckets.drop("n"), "bucket").withColumn("alike", F.expr("low = high")).drop("low", "high"), "shared-runs")
    mixed = shared.where("not alike").drop("alike")
    run = F.struct("row", "first", "last", "at", "bucket")
    classes = kept(mixed.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.min(run).alias("witness")), "classes")
    repeated = mixed.join(classes.where("n > 1").select("id"), "id", "left_semi")
    place = ["row", "first", "last"]
    found = own.select(place).unionByName(shared.where("alike").select(place)).unionByName(repeated.select(place))
    return found, classes.select("witness.*")


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each ``row`` of ``docs`` (row, text) with repeated windows, the array ``spans``.

    A span is ``first << 32 | end``: bytes from ``first`` up to ``end`` are covered by
    windows that also start elsewhere. Spans may overlap.
    """
    def initial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, blobs in encoded_groups(batch["text"]):
                yield _frame(batch["row"].iloc[first:first + len(blobs)], [first_runs(np.frombuffer(b, np.uint8), length) for b in blobs])

    runs = kept(docs.where(F.octet_length("text") >= length).mapInPandas(initial, _RUNS), "runs")
    found, left = _settle(runs)
    for width in SPLITS:
        def split(batches: Iterator[pd.DataFrame], width: int = width) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for first, blobs in encoded_groups(batch["text"]):
                    part = batch.iloc[first:first + len(blobs)]
                    yield _frame(part["row"], [
                        split_runs(np.frombuffer(b, np.uint8), np.asarray(r, np.int64).reshape(-1, 4), width, length)
                        for b, r in zip(blobs, part["runs"])])

        cut = F.array(*[F.col(c).cast("long") for c in ("first", "last", "at", "bucket")])
        by_row = kept(left.groupBy("row").agg(F.flatten(F.collect_set(cut)).alias("runs")), "open-runs")
        more, left = _settle(kept(_with_text_runs(docs, by_row).mapInPandas(split, _RUNS), "runs"))
        found = found.unionByName(more)
    span = F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR((F.col("last") + length).cast("long"))
    return kept(found.groupBy("row").agg(F.collect_set(span).alias("spans")), "repeated-spans")


def merged_spans(spans: Sequence[int]) -> np.ndarray:
    """Maximal covered runs as rows of start and end; spans that touch or overlap become one."""
    packed = np.sort(np.asarray(spans, np.int64))
    first, end = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
    new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
    return np.stack([first[new], end[np.r_[new[1:], len(first)] - 1]], axis=1)


def _cut_out(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for (data,), packed in zip(map(encode, zip(text)), spans):
        runs = merged_spans(packed)
        edges = [0, *runs.ravel().tolist(), len(data)]
        rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
        out.append((rest, len(data) - len(rest), len(runs)))
    return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``docs`` with columns ``kept_bytes``, ``n_removed`` and ``n_spans``.

    Every byte goes that a window of ``length`` bytes covers which also starts anywhere else, in
    the same text or another; windows are compared as they stand in the input. A null text counts
    as empty and texts shorter than a window keep all bytes. Of repeated rows, both lose what they share.
    """
    row, spans, cut = (free_name(docs.columns, n) for n in ("row", "spans", "cut"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = repeated_windows(docs.select(row_key(id_col, text_col).alias("row"), text.alias("text")), length)
    marked = with_hit(docs.withColumn(row, row_key(id_col, text_col)), row, kept(bits_of(found, "row"), "rows-with-spans"), cut)
    columns: list[Column] = [F.col(c) for c in docs.columns]
    whole = [text.cast("binary").alias("kept_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans")]
    cut_out = F.pandas_udf(_cut_out, "kept binary, n_removed long, n_spans long")
    shared = marked.where(F.col(cut)).drop(cut).join(found.toDF(row, spans), row, "left")
    changed = shared.where(F.col(spans).isNotNull()).withColumn(cut, cut_out(text, F.col(spans)))
    return (marked.where(~F.col(cut)).select(*columns, *whole)
            .unionByName(shared.where(F.col(spans).isNull()).select(*columns, *whole))
            .unionByName(changed.select(*columns, F.col(cut)["kept"].alias("kept_bytes"), F.col(cut)["n_removed"].alias("n_removed"),
                                        F.col(cut)["n_spans"].alias("n_spans"))))


def with_text_cut(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated passages gone from its text. Of a character that a cut runs through, nothing stays."""
    rest = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    text = F.when(F.col("n_removed") == 0, F.col(text_col)).otherwise(F.replace(rest, F.lit("\ufffd"), F.lit("")))
    return without_repeats(docs, text_col, id_col, length).withColumn(text_col, text).select(docs.columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 400 bytes or more that occur elsewhere are gone."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"))
