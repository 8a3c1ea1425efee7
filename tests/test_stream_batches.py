"""Streams that get their feed in several batches and are stopped in between. All rows are made up for the tests."""

from __future__ import annotations

import datetime

from tillroll.plans import streams
from tillroll.streaming import feeds

DAY = datetime.datetime(2025, 3, 10)
LINE = ("receiptId string, itemIndex int, receiptDateTime string, platform string, quantity long, unitPrice long, "
        "ingestTime timestamp_ntz")


def line(receipt: str, item: int, time: str | None, days: float) -> tuple:
    return receipt, item, time, "Shop ", 2, 500, DAY + datetime.timedelta(days=days)


def add(spark, folder, table: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder / f"{table}.parquet"))


def counts(df) -> dict:
    return {r["arrival_day"].day: (r["late_lines"], r["bad_time_lines"]) for r in df.collect()}


def test_late_lines_count_once_on_the_day_they_arrive(spark, tmp_path):
    run = str(tmp_path / "run")
    add(spark, tmp_path, "receipt_lines", [
        line("a", 1, "10/03/2025 00:00", 0), line("a", 2, "8/3/2025 00:00", 0), line("a", 3, "7/3/2025 23:59", 0), line("a", 3, "7/3/2025 23:59", 0),
        line("b", 1, "31/02/2025 10:00", 0.5), line("b", 2, None, 0.5)], LINE)
    assert counts(streams.streaming_late_line_counts(spark, str(tmp_path), run)) == {10: (1, 2)}
    add(spark, tmp_path, "receipt_lines", [
        line("a", 3, "7/3/2025 23:59", 0), line("c", 1, "1/3/2025 8:00", 1), line("c", 2, "soon", 1), line("d", 1, "11/3/2025 7:05", 2)], LINE)
    want = {10: (1, 2), 11: (1, 1)}
    assert counts(streams.streaming_late_line_counts(spark, str(tmp_path), run)) == want
    hourly = sorted(map(tuple, streams.streaming_hourly_sales(spark, str(tmp_path), run).collect()))
    assert sum(row[2] for row in hourly) + 1 + 2 + 1 + 1 == spark.read.parquet(str(tmp_path / "receipt_lines.parquet")).select("receiptId", "itemIndex").distinct().count()

    # The last batch was written, but the stream stopped before it noted that.
    commits = tmp_path / "run" / "checkpoint" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    assert counts(streams.streaming_late_line_counts(spark, str(tmp_path), run)) == want
    assert sorted(map(tuple, streams.streaming_hourly_sales(spark, str(tmp_path), run).collect())) == hourly


def test_a_batch_reads_back_only_the_ids_it_could_repeat(spark, tmp_path):
    schema = "receiptId string, platform string, receiptDateTime string, productNames string, finalAmount long, ingestTime timestamp_ntz"

    def receipt(name: str, amount: int, days: int) -> tuple:
        return name, "a", "1/1/2025 10:00", "x", amount, DAY + datetime.timedelta(days=days)

    run = str(tmp_path / "run")
    batches = [[receipt("2501-1", 1, 0), receipt("2502-1", 2, 0), receipt("2502-1", 3, 1)], [receipt("2503-1", 4, 2), receipt("2501-1", 9, 2)],
               [receipt("2503-1", 8, 3), receipt("", 5, 3), receipt("2503-2", 6, 3)]]
    for rows in batches:
        add(spark, tmp_path, "receipts", rows, schema)
        got = streams.streaming_receipt_dedup(spark, str(tmp_path), run)
    assert {r["receiptId"]: r["finalAmount"] for r in got.collect()} == {"2501-1": 1, "2502-1": 2, "2503-1": 4, "": 5, "2503-2": 6}
    assert got.count() == 5
    sink = spark.read.parquet(f"{run}/receipts")
    known = feeds.forwarded_ids(sink, 2, ["i2503", "i"])
    assert [r["receiptId"] for r in known.collect()] == ["2503-1"]
    scan = known._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: ")[1]
    assert "id_start" in scan.split("PushedFilters")[0]
