"""Streaming jobs run to the end of the available feed.

Each call starts a fresh run folder under the shared checkpoint folder
(``spark.checkpoint.dir``) holding the stream checkpoints and sinks, drains
the feed, and returns the final table read from the sink. Passing an
existing ``run_dir`` resumes that run: already processed files are skipped
and replayed batches overwrite their own output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.sales import late_receipt_monitor as _late_monitor
from tillroll.plans.sql_fragments import day_first
from tillroll.session import checkpoint_subdir
from tillroll.sources.tables import read_table
from tillroll.streaming import feeds


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one streaming run under the shared checkpoint folder."""
    return checkpoint_subdir(spark, "streams", f"{job}-{uuid.uuid4().hex[:12]}")


def streaming_hourly_sales(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Hourly lines, receipts and revenue per platform from the line feed."""
    run = run_dir or new_run_dir(spark, "hourly-sales")
    feeds.hourly_sales_stream(feeds.file_stream(spark, data_dir, "receipt_lines"), f"{run}/out", f"{run}/checkpoint")
    return feeds.hourly_sales_table(spark, f"{run}/out")


def streaming_late_line_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Lines that the hourly sales stream leaves out, per day they arrived.

    The counts come from that stream itself. Given the folder of its run, they stand next to its hourly table.
    """
    run = run_dir or new_run_dir(spark, "hourly-sales")
    streaming_hourly_sales(spark, data_dir, run)
    return feeds.late_line_counts(spark, f"{run}/out")


#: Reference SQL (DuckDB) of the whole feed's late lines; the tests compare the stream with it.
STREAMING_LATE_LINE_COUNTS_SQL = f"""
WITH lines AS (SELECT DISTINCT ON (receiptId, itemIndex) ingestTime, {day_first('receiptDateTime')} AS receipt_ts FROM receipt_lines)
SELECT CAST(ingestTime AS DATE) AS arrival_day, count(receipt_ts) AS late_lines, count(*) - count(receipt_ts) AS bad_time_lines
FROM lines WHERE receipt_ts IS NULL OR ingestTime - receipt_ts > INTERVAL 2 DAYS GROUP BY 1
"""


def _dedup(spark: SparkSession, data_dir: str, run: str) -> str:
    feeds.receipt_dedup_stream(feeds.file_stream(spark, data_dir, "receipts"), f"{run}/receipts",
                               f"{run}/checkpoint-dedup")
    return f"{run}/receipts"


DEDUP_COLUMNS = ["receiptId", "platform", "receiptDateTime", "productNames", "finalAmount", "ingestTime"]


def streaming_receipt_dedup(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each receipt forwarded once from the wide receipt feed."""
    run = run_dir or new_run_dir(spark, "receipt-dedup")
    sink = _dedup(spark, data_dir, run)
    schema = read_table(spark, data_dir, "receipts").schema
    return feeds.deduplicated_receipts(spark, sink, schema).select(*DEDUP_COLUMNS)


def streaming_pair_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running co-purchase pair counts over the deduplicated receipt stream."""
    run = run_dir or new_run_dir(spark, "pair-counts")
    sink = _dedup(spark, data_dir, run)
    feeds.pair_count_stream(feeds.file_stream(spark, sink), f"{run}/pairs", f"{run}/checkpoint-pairs")
    return feeds.pair_count_table(spark, f"{run}/pairs")


def late_receipt_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts arrived, late and unreadable per arrival day and platform."""
    return _late_monitor(read_table(spark, data_dir, "receipts"))
