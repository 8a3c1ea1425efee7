"""Costly text rules must run once per text, and only for columns that a job returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import listings as L
from tillroll.operators import mining, receipts
from tillroll.operators.recommend import receipt_pairs
from tillroll.plans import listings


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_products_leave_unused_listing_columns_alone(spark):
    raw = spark.createDataFrame([("1", "Tiki", "20", "http://a")], "product_id string, platform string, sale_price string, thumbnail_url string")
    products = L.build_products(L.clean_master(raw))
    kept = products._jdf.queryExecution().withCachedData().toString()
    columns = kept.split("InMemoryRelation [", 1)[1].split("]", 1)[0]
    assert "sale_price" in columns and "thumbnail_url" not in columns
    assert [r["unitPrice"] for r in products.collect()] == [1000]


def test_dominant_shop_is_found_by_its_stored_name(spark):
    products = spark.range(9).select(F.col("id").cast("string").alias("product_id"), F.when(F.col("id") < 6, "Lotte").when(F.col("id") < 8, "lotte").otherwise("tiki").alias("platform"))
    balanced, report = listings.downsample(products)
    assert {r["platform"]: r["count"] for r in balanced.groupBy("platform").count().collect()} == {p: after for p, (_, after) in report.items()}


@pytest.mark.parametrize("job", [receipts.invoice_lines, mining.baskets])
def test_product_keys_are_made_once(spark, job):
    lists = ["productNames", "quantities", "unitPrices", "lineAmounts"]
    wide = spark.createDataFrame([("r", " Trà  XANH ||bia|bia", "1|1|1|1", "5|5|5|5", "5|5|5|5")], ["receiptId", *lists])
    rows = job(wide)
    column = "product_key" if job is receipts.invoice_lines else "items"
    assert optimized(rows.select(column)).count("lower(") == 1
    expected = ["trà xanh", "bia", "bia"] if column == "product_key" else [["bia", "trà xanh"]]
    assert [r[0] for r in rows.select(column).collect()] == expected


def test_each_pair_of_a_receipt_once(spark):
    bought = spark.createDataFrame([("r", x) for x in "cab"] + [("s", "a")], ["receipt_id", "product_key"])
    assert sorted(r["p"] for r in receipt_pairs(bought).collect()) == [["a", "b"], ["a", "c"], ["b", "c"]]
