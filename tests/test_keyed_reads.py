"""Jobs that group lines by receipt: what one task holds must not grow with the table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans import receipts, recommend, sales
from tillroll.sources import tables


@pytest.fixture(scope="module")
def lines_dir(spark, tmp_path_factory):
    """Receipts of three lines each, made up for the test and stored as one file."""
    folder = str(tmp_path_factory.mktemp("keyed"))
    receipt, amount = F.floor(F.col("id") / 3), F.lit(500).cast("long")
    lines = spark.range(3000).select(
        F.concat(F.lit("r"), receipt).alias("receiptId"), F.lit("01/02/2024 10:00:00").alias("receiptDateTime"), F.lit("Tiki").alias("platform"),
        (F.col("id") % 3).cast("int").alias("itemIndex"), F.lit("sua").alias("productName"), F.lit("a").alias("brand"), F.lit(1).cast("long").alias("quantity"),
        amount.alias("unitPrice"), F.lit(0.1).alias("vatRate"), amount.alias("finalAmount"))
    lines.coalesce(1).write.parquet(f"{folder}/receipt_lines.parquet")
    return folder


def grouped_rows(job, spark, folder, monkeypatch) -> list[int]:
    """Rows of each partition that the job's result comes in, when a task may group 256 bytes of the table."""
    monkeypatch.setattr(tables, "SPREAD_MIN_BYTES", 1)
    monkeypatch.setattr(tables, "KEYED_BYTES", 1 << 8)
    return [r["count"] for r in job(spark, folder).groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("job", [sales.invoice_level, receipts.receipts_from_lines, receipts.receipt_totals])
def test_tasks_grow_in_number_not_in_size(spark, lines_dir, monkeypatch, job):
    rows = grouped_rows(job, spark, lines_dir, monkeypatch)
    assert sum(rows) == 1000
    assert len(rows) > 2 * max(spark.sparkContext.defaultParallelism, 8)
    assert max(rows) < 150


@pytest.mark.parametrize("job", [
    sales.invoice_level,
    sales.platform_distribution,
    sales.monthly_trend,
    receipts.receipt_totals,
    sales.platform_sales_summary,
    sales.monthly_basket_kpis,
    sales.amount_histogram,
])
def test_lines_are_dealt_out_once(spark, lines_dir, monkeypatch, job):
    monkeypatch.setattr(tables, "SPREAD_MIN_BYTES", 1)
    monkeypatch.setattr(tables, "KEYED_BYTES", 1 << 8)
    plan = job(spark, lines_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_suggestions_shuffle_no_basket(spark, tmp_path, monkeypatch):
    """Receipts are brought together when they are read; no later step may deal out baskets or offers again."""
    goods = F.when(F.col("id") % 4 == 0, "trà|sữa|bánh").when(F.col("id") % 4 == 1, "trà|sữa").otherwise("bia|kẹo")  # made up for the test
    receipts = spark.range(60).select(F.col("id").cast("string").alias("receiptId"), goods.alias("productNames"),
                                      *[F.lit("1|1|1").alias(c) for c in ("quantities", "unitPrices", "lineAmounts")])
    receipts.write.parquet(f"{tmp_path}/receipts.parquet")
    monkeypatch.setattr(tables, "SPREAD_MIN_BYTES", 1)
    found = recommend.basket_suggestions(spark, str(tmp_path))
    assert {r["product_key"] for r in found.where("receipt_id = '1'").collect()} == {"bánh"}
    assert "Exchange hashpartitioning(receipt_id" not in found._jdf.queryExecution().executedPlan().toString()
