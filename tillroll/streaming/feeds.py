"""Structured Streaming jobs over the receipt feeds.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint folder, and writes every micro-batch into a sink folder named by
the batch id. A batch that is replayed after a stop overwrites its own
folder, so results are never counted twice; the final tables are grouped
sums over the sink folders.

* hourly sales: re-sent lines are dropped by streaming deduplication on
  ``(receiptId, itemIndex)`` with a watermark on arrival time, so the state
  holds only keys that can still be re-sent inside the lateness window;
  first arrivals more than two days after their receipt time are kept out of
  the totals and counted per arrival day instead.
* receipt dedup: each receipt id is forwarded once, its earliest arrival;
  a batch keeps the earliest row per id and drops ids already in the sink.
  Ids begin with their date, so the sink is laid out by the start of the id,
  and a batch reads back only the part that its own ids belong to.
* pair counts: the deduplicated receipts are read as a stream and each batch
  adds its item, pair and basket counts; supports and lift are derived from
  the running sums.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from tillroll.functions.text import parse_day_first
from tillroll.operators.mining import _pairs, basket_items
from tillroll.operators.receipts import first_per_receipt
from tillroll.sources import fs

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Stream the Parquet files of a table.

    ``name`` picks ``name.parquet`` out of a folder of tables, be it one file or a
    folder of part files; without it every file under ``folder`` belongs to the table.
    """
    reader = spark.readStream
    if name and fs.is_folder(spark, os.path.join(folder, f"{name}.parquet")):
        folder, name = os.path.join(folder, f"{name}.parquet"), None
    if name:
        schema = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema
        reader = reader.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    else:
        reader = reader.schema(spark.read.parquet(folder).schema)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(sink, f"{BATCH}={batch_id}"))


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read_sink(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    if any(d.startswith(f"{BATCH}=") for d in fs.child_names(spark, sink)):
        return spark.read.parquet(sink)
    return spark.createDataFrame([], StructType(schema.fields + [StructField(BATCH, LongType())]))


# --- hourly sales -----------------------------------------------------------

ACCEPTED_SCHEMA = StructType([StructField("hour", TimestampType()), StructField("platform", StringType()),
                              StructField("receiptId", StringType()), StructField("lines", LongType()),
                              StructField("revenue", LongType())])
LATE_SCHEMA = StructType([StructField("arrival_day", DateType()), StructField("late_lines", LongType()),
                          StructField("bad_time_lines", LongType())])


def hourly_sales_stream(lines: DataFrame, out_dir: str, checkpoint: str, lateness: str = "2 days") -> None:
    """Run the hourly sales stream over a receipt line feed until it is drained."""
    prepared = lines.select(
        "receiptId", "itemIndex", "quantity", "unitPrice", "ingestTime", "platform",
        parse_day_first(F.col("receiptDateTime")).alias("receipt_ts"),
        F.col("ingestTime").cast("timestamp").alias("_arrived"))
    first_arrivals = (prepared.withWatermark("_arrived", lateness)
                      .dropDuplicatesWithinWatermark(["receiptId", "itemIndex"]))
    accepted_sink, late_sink = os.path.join(out_dir, "accepted"), os.path.join(out_dir, "late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ts = F.col("receipt_ts").cast("timestamp_ntz")
        in_time = ts.isNotNull() & (F.col("ingestTime") <= ts + F.expr(f"INTERVAL {lateness}"))
        flagged = batch.withColumn("_ok", in_time).persist()
        _write_batch(flagged.where("_ok").select(
            F.date_trunc("hour", F.col("receipt_ts")).alias("hour"),
            F.coalesce(F.lower(F.btrim(F.col("platform"))), F.lit("unknown")).alias("platform"),
            "receiptId", (F.col("quantity") * F.col("unitPrice")).cast("long").alias("revenue"))
            .groupBy("hour", "platform", "receiptId").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")),
            accepted_sink, batch_id)
        _write_batch(flagged.where(~F.col("_ok")).groupBy(F.to_date("ingestTime").alias("arrival_day")).agg(
            F.count("receipt_ts").alias("late_lines"),
            F.count(F.when(F.col("receipt_ts").isNull(), 1)).alias("bad_time_lines")), late_sink, batch_id)
        flagged.unpersist()

    _run(first_arrivals, handle, checkpoint)


def hourly_sales_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines, receipts and revenue per hour and platform from the stream's sink."""
    accepted = _read_sink(spark, os.path.join(out_dir, "accepted"), ACCEPTED_SCHEMA)
    return accepted.groupBy("hour", "platform").agg(
        F.sum("lines").cast("long").alias("lines"), F.countDistinct("receiptId").alias("receipts"),
        F.sum("revenue").cast("long").alias("revenue"))


def late_line_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines that the hourly sales left out, too late or with unreadable times, per day they arrived."""
    late = _read_sink(spark, os.path.join(out_dir, "late"), LATE_SCHEMA)
    return late.groupBy("arrival_day").agg(*[F.sum(c).cast("long").alias(c) for c in ("late_lines", "bad_time_lines")])


def dropped_late_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals of lines kept out as too late or with unreadable times."""
    late = _read_sink(spark, os.path.join(out_dir, "late"), LATE_SCHEMA)
    return late.agg(F.coalesce(F.sum("late_lines"), F.lit(0)).cast("long").alias("late_lines"),
                    F.coalesce(F.sum("bad_time_lines"), F.lit(0)).cast("long").alias("unreadable_lines"))


# --- receipt dedup ----------------------------------------------------------

#: Column that the sink is laid out by, and letters of the id in it: year and month.
ID_START, ID_LETTERS = "id_start", 4
#: Starts of ids that a batch looks up by name; one with more reads all of them.
LISTED_STARTS = 1000


def forwarded_ids(sink: DataFrame, batch_id: int, starts: Sequence[str]) -> DataFrame:
    """Ids that batches before ``batch_id`` forwarded, of the folders in ``starts`` if these are few."""
    earlier = sink.where(F.col(BATCH) < batch_id)
    return (earlier.where(F.col(ID_START).isin(list(starts))) if len(starts) <= LISTED_STARTS else earlier).select("receiptId")


def receipt_dedup_stream(receipts: DataFrame, sink: str, checkpoint: str) -> None:
    """Forward each receipt id once, its earliest arrival, into ``sink``."""
    columns = receipts.columns
    schema = StructType(receipts.schema.fields + [StructField(ID_START, StringType())])
    # The letter before it keeps Spark from reading the folder names as numbers.
    start = F.concat(F.lit("i"), F.substring("receiptId", 1, ID_LETTERS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = first_per_receipt(batch).withColumn(ID_START, start).persist()
        starts = [r[0] for r in first.select(ID_START).distinct().limit(LISTED_STARTS + 1).collect()]
        seen = forwarded_ids(_read_sink(batch.sparkSession, sink, schema), batch_id, starts)
        new = first.join(seen, "receiptId", "left_anti").select(*columns, ID_START)
        new.hint("rebalance", ID_START).write.mode("overwrite").partitionBy(ID_START).parquet(os.path.join(sink, f"{BATCH}={batch_id}"))
        first.unpersist()

    _run(receipts, handle, checkpoint)


def deduplicated_receipts(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The receipts the dedup stream has forwarded so far."""
    return _read_sink(spark, sink, schema).drop(BATCH, ID_START)


# --- running pair counts ----------------------------------------------------

PAIR_SCHEMA = StructType([StructField("item_a", StringType()), StructField("item_b", StringType()),
                          StructField("pair_count", LongType())])
ITEM_SCHEMA = StructType([StructField("item", StringType()), StructField("item_count", LongType())])
SET_SCHEMA = StructType([StructField("sets", LongType())])


def pair_count_stream(receipts: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Add each batch's basket, item and pair counts to the running totals."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        sets = (batch.where(F.col("productNames").isNotNull())
                .select(basket_items(F.col("productNames")).alias("items")).where(F.size("items") > 0)).persist()
        _write_batch(sets.agg(F.count(F.lit(1)).alias("sets")), os.path.join(out_dir, "sets"), batch_id)
        _write_batch(sets.select(F.explode("items").alias("item")).groupBy("item")
                     .agg(F.count(F.lit(1)).alias("item_count")), os.path.join(out_dir, "items"), batch_id)
        _write_batch(sets.select(F.explode(_pairs(F.col("items"))).alias("p"))
                     .groupBy(F.col("p")[0].alias("item_a"), F.col("p")[1].alias("item_b"))
                     .agg(F.count(F.lit(1)).alias("pair_count")), os.path.join(out_dir, "pairs"), batch_id)
        sets.unpersist()

    _run(receipts, handle, checkpoint)


def pair_count_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current pair counts with support and lift from the running sums."""
    n = _read_sink(spark, os.path.join(out_dir, "sets"), SET_SCHEMA).agg(F.sum("sets")).first()[0] or 0
    items = (_read_sink(spark, os.path.join(out_dir, "items"), ITEM_SCHEMA).groupBy("item")
             .agg(F.sum("item_count").alias("n")))
    pairs = (_read_sink(spark, os.path.join(out_dir, "pairs"), PAIR_SCHEMA).groupBy("item_a", "item_b")
             .agg(F.sum("pair_count").cast("long").alias("pair_count")))
    total = F.lit(float(max(n, 1)))
    a = items.select(F.col("item").alias("item_a"), (F.col("n") / total).alias("sa"))
    b = items.select(F.col("item").alias("item_b"), (F.col("n") / total).alias("sb"))
    out = pairs.join(a, "item_a").join(b, "item_b")
    support = F.col("pair_count") / total
    return out.select("item_a", "item_b", "pair_count", support.alias("support"),
                      (support / (F.col("sa") * F.col("sb"))).alias("lift"))
