"""Streams over tables stored as folders, and reports and writers on edge data."""

from __future__ import annotations

import os

import pytest

from tillroll.operators.sales import amount_histogram
from tillroll.plans import listings, streams


def test_stream_reads_a_folder_of_parts_like_one_file(spark, data_root, tmp_path):
    single = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{single}/receipts.parquet").repartition(3).write.parquet(str(tmp_path / "receipts.parquet"))
    one, many = (sorted(r["receiptId"] for r in streams.streaming_receipt_dedup(spark, d).select("receiptId").collect())
                 for d in (single, str(tmp_path)))
    assert one and one == many


def test_histogram_of_zero_amounts_has_all_bins(spark):
    rows = amount_histogram(spark.createDataFrame([(0,), (0,)], "finalAmount long")).collect()
    assert len(rows) == 28 and sum(r["receipts"] for r in rows) == 2


def test_products_of_an_earlier_run_stay_when_none_is_sellable(spark, data_root, tmp_path):
    good, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    before = listings.write_products(spark, good, out).count()
    crawl = spark.read.parquet(f"{good}/listings.parquet").selectExpr("* except (sale_price, original_price)", "'' sale_price", "'' original_price")
    crawl.write.parquet(str(tmp_path / "listings.parquet"))
    with pytest.raises(ValueError, match="no sellable product"):
        listings.write_products(spark, str(tmp_path), out)
    assert spark.read.parquet(f"{out}/products").count() == before > 0
