"""Receipt parsing and pricing cases, round trips, and exact seeded sampling."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tillroll.operators import receipts as R
from tillroll.operators import sampling as S
from tillroll.plans import listings as PL
from tillroll.plans import receipts as PR
from tillroll.sources.tables import MissingColumnsError, read_csv_text, write_csv


def test_invoice_lines_alignment(spark):
    # made-up receipt with a blank name, a filler line, a bad quantity and a short price list
    rows = [("r1", "A |  | B | san pham bo sung 1", "2 | 9 | x", "10", "20 | 0", "shop")]
    df = spark.createDataFrame(rows, "receiptId string, productNames string, quantities string, unitPrices string, "
                                     "lineAmounts string, platform string")
    got = [(r["product_key"], r["quantity"], r["unit_price"], r["position"]) for r in R.invoice_lines(df).collect()]
    assert got == [("a", 2.0, 10.0, 1), ("b", 1.0, 0.0, 3)]


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("r1",)], "receiptId string")
    try:
        R.invoice_lines(df)
    except MissingColumnsError as err:
        assert "productNames" in str(err) and "lineAmounts" in str(err)
    else:
        raise AssertionError("missing columns were not reported")


def test_receipt_totals_rounding(spark):
    rows = [("r1", 1, 3, 12500, 0.10), ("r1", 1, 3, 12500, 0.10)]
    lines = spark.createDataFrame(rows, "receiptId string, itemIndex int, quantity bigint, unitPrice bigint, "
                                        "vatRate double")
    r = R.receipt_totals(lines).first()
    assert (r["subtotal"], r["vat_amount"], r["total"], r["final_amount"]) == (37500, 3750, 41250, 41000)
    assert (r["cash_given"], r["change"], r["line_count"]) == (41000, 0, 1)


def test_pack_then_parse_round_trip(spark, tmp_path):
    rows = [("r1", "01/02/2024 10:00", "bhx", 1, "sữa tươi", "vina", 2, 10000, 0.08),
            ("r1", "01/02/2024 10:00", "bhx", 2, "túi nilon", None, 1, 1000, 0.08),
            ("r2", "02/02/2024 11:00", "tiki", 1, "trà xanh", "c2", 3, 8000, 0.10)]
    lines = spark.createDataFrame(rows, "receiptId string, receiptDateTime string, platform string, itemIndex int, "
                                        "productName string, brand string, quantity bigint, unitPrice bigint, "
                                        "vatRate double")
    wide = R.pack_receipts(lines)
    path = str(tmp_path / "wide")
    write_csv(wide, path)
    back = read_csv_text(spark, path)
    parsed = {(r["receipt_id"], r["product_key"], r["quantity"], r["unit_price"]) for r in R.invoice_lines(back).collect()}
    assert parsed == {("r1", "sữa tươi", 2.0, 10000.0), ("r1", "túi nilon", 1.0, 1000.0), ("r2", "trà xanh", 3.0, 8000.0)}
    r1 = [r for r in back.collect() if r["receiptId"] == "r1"][0]
    assert r1["brands"] == "vina | " and r1["transactionBrands"] == "vina"


def test_smallest_per_group_is_exact(spark):
    rows = [(g, i) for g, n in (("a", 500), ("b", 40), ("c", 3)) for i in range(n)]
    df = (spark.createDataFrame(rows, "g string, i int").withColumn("u", S.seeded_uniform(7, F.col("i"), F.col("g")))
          .withColumn("k", F.lit(25)))
    got = S.smallest_per_group(df, "g", "u", "k").collect()
    counts = Counter(r["g"] for r in got)
    assert counts == {"a": 25, "b": 25, "c": 3}
    expected = set()
    for g in ("a", "b", "c"):
        members = sorted((r["u"], r["i"]) for r in df.where(F.col("g") == g).collect())[:25]
        expected |= {(g, i) for _, i in members}
    assert {(r["g"], r["i"]) for r in got} == expected


def test_quota_sample_and_downsample_sizes(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sample = PL.quota_sample(spark, folder, total=11)
    products = PL.build_products(spark, folder)
    have = Counter(r["platform"] for r in products.collect())
    shops = sorted(have)
    quota = {p: 11 // len(shops) + (1 if i < 11 % len(shops) else 0) for i, p in enumerate(shops)}
    got = Counter(r["platform"] for r in sample.collect())
    assert got == {p: min(q, have[p]) for p, q in quota.items() if min(q, have[p]) > 0}
    orders = sorted(r["draw_order"] for r in sample.collect() if r["platform"] == shops[0])
    assert orders == list(range(1, len(orders) + 1))
    balanced, report = PL.downsample(products.persist(), "lotte", 42)
    others = [n for p, n in have.items() if "lotte" not in p]
    target = max(1, round(sum(others) / len(others)))
    got = Counter(r["platform"] for r in balanced.collect())
    for p, n in have.items():
        assert got[p] == (min(n, target) if "lotte" in p else n)
        assert report[p] == (n, got[p])


def test_copurchase_edges_are_symmetric(spark, data_root):
    edges = PL.product_copurchase_edges(spark, os.path.join(data_root, "sf0.01")).collect()
    pairs = {(r["platform"], r["src"], r["dst"]) for r in edges}
    assert len(pairs) == len(edges) > 0
    assert all((p, d, s) in pairs for p, s, d in pairs)
    assert all(s != d and s.startswith(p + "::") and d.startswith(p + "::") for p, s, d in pairs)


def test_weighted_key_prefers_heavy_items(spark):
    rows = [(i, 1 if i < 500 else 50) for i in range(1000)]
    df = spark.createDataFrame(rows, "i int, w int").withColumn(
        "key", S.weighted_key(S.seeded_uniform(3, F.col("i")), F.col("w"))).withColumn("g", F.lit("x")).withColumn(
        "k", F.lit(100))
    drawn = S.smallest_per_group(df, "g", "key", "k").collect()
    heavy = sum(1 for r in drawn if r["w"] == 50)
    assert len(drawn) == 100 and heavy > 90
    assert math.isfinite(drawn[0]["key"])


def test_upsert_batches_keep_latest_arrival_and_rerun_is_idempotent(spark, tmp_path):
    from tillroll.sources import fs

    schema = "receiptId string, ingestTime timestamp, finalAmount long, platform string"
    # made-up receipt feed: r1 resubmitted later, r2 sent twice in one batch, a null id
    first = spark.createDataFrame([
        ("r1", datetime(2025, 1, 1, 9), 1000, "a"),
        ("r2", datetime(2025, 1, 1, 10), 2000, "b"),
        ("r2", datetime(2025, 1, 1, 10), 2000, "b"),
        (None, datetime(2025, 1, 1, 11), 5, "c")], schema)
    second = spark.createDataFrame([
        ("r1", datetime(2025, 1, 2, 9), 1500, "a"),
        ("r3", datetime(2025, 1, 2, 9), 3000, "c"),
        ("r2", datetime(2024, 12, 31, 9), 9999, "b")], schema)
    target = str(tmp_path / "receipts_current")
    PR.upsert_receipts(spark, first, target)
    got = PR.upsert_receipts(spark, second, target)
    want = {("r1", 1500), ("r2", 2000), ("r3", 3000)}
    assert {(r["receiptId"], r["finalAmount"]) for r in got.collect()} == want
    assert fs.read_text(spark, os.path.join(target, "_CURRENT")).strip() == "v000002"
    again = PR.upsert_receipts(spark, second, target)
    assert sorted(again.collect()) == sorted(got.collect())
    assert fs.read_text(spark, os.path.join(target, "_CURRENT")).strip() == "v000003"
    assert sorted(fs.child_names(spark, target)) == ["v000001", "v000002", "v000003"]


def test_a_small_batch_leaves_the_files_of_other_buckets_alone(spark, tmp_path):
    target = tmp_path / "receipts_current"
    rows = [(f"r{i}", datetime(2025, 1, 1), i, "a") for i in range(600)]
    schema = "receiptId string, ingestTime timestamp, finalAmount long, platform string"
    PR.upsert_receipts(spark, spark.createDataFrame(rows, schema), str(target))
    got = PR.upsert_receipts(spark, spark.createDataFrame([("r7", datetime(2025, 1, 2), -7, "b"), ("new", datetime(2025, 1, 2), 1, "b")], schema), str(target))
    assert len(list((target / "v000002").glob("bucket=*"))) <= 2
    assert {r["receiptId"]: r["finalAmount"] for r in got.collect()} == {**{r[0]: r[2] for r in rows}, "r7": -7, "new": 1}
    assert got.count() == 601
    assert PR.upsert_receipts(spark, spark.createDataFrame([], schema), str(target)).count() == 601


def test_tables_and_markers_accept_file_system_uris(spark, data_root, tmp_path):
    from tillroll.sources import fs
    from tillroll.sources.tables import read_table

    uri_dir = "file://" + os.path.join(data_root, "sf0.001")
    assert read_table(spark, uri_dir, "receipts").count() == read_table(
        spark, os.path.join(data_root, "sf0.001"), "receipts").count()
    target = "file://" + str(tmp_path / "marker")
    assert fs.read_text(spark, target + "/_CURRENT") is None and fs.child_names(spark, target) == []
    fs.write_text_replacing(spark, target + "/_CURRENT", "v000001")
    fs.write_text_replacing(spark, target + "/_CURRENT", "v000002")
    assert fs.read_text(spark, target + "/_CURRENT") == "v000002"
    assert fs.exists(spark, target) and fs.total_bytes(spark, target) == len("v000002")
