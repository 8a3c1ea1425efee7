"""Catalog search against Python regular expressions, streaming runs against
batch results (including a resumed run), and the shape of key plans."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from tillroll.operators import receipts as R
from tillroll.plans import mining, recommend, streams
from tillroll.sources.tables import read_table


def test_search_matches_python_regex(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    catalog = sorted((r["product_id"], r["product_name"]) for r in recommend.product_catalog(spark, folder).collect())
    requests = read_table(spark, folder, "search_terms").collect()
    got = {}
    for r in recommend.search_catalog(spark, folder).collect():
        got.setdefault(r["request_id"], []).append(r["product_id"])
    invalid = {r["request_id"] for r in recommend.invalid_searches(spark, folder).collect()}
    broken = set()
    for req in requests:
        try:
            re.compile((req["query"] or "").strip().lower())
        except re.error:
            broken.add(req["request_id"])
    assert invalid == broken
    for req in requests:
        q = (req["query"] or "").strip().lower()
        try:
            pat = re.compile(q)
        except re.error:
            assert req["request_id"] in invalid and req["request_id"] not in got
            continue
        want = [pid for pid, name in catalog if not q or pat.search(name.lower())][:200]
        assert sorted(got.get(req["request_id"], [])) == want, q


def test_streaming_receipt_dedup_and_resume(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    run = str(tmp_path / "dedup-run")
    first = {tuple(r) for r in streams.streaming_receipt_dedup(spark, folder, run).collect()}
    again = {tuple(r) for r in streams.streaming_receipt_dedup(spark, folder, run).collect()}
    assert first == again
    batch = R.first_per_receipt(read_table(spark, folder, "receipts")).select(*streams.DEDUP_COLUMNS)
    assert first == {tuple(r) for r in batch.collect()}


def test_streaming_hourly_sales_matches_batch(spark, data_root, tmp_path):
    from tillroll.functions.text import parse_day_first

    folder = os.path.join(data_root, "odd")
    got = {tuple(r) for r in streams.streaming_hourly_sales(spark, folder, str(tmp_path / "hourly")).collect()}
    lines = read_table(spark, folder, "receipt_lines").dropDuplicates(["receiptId", "itemIndex"])
    ts = parse_day_first(F.col("receiptDateTime"))
    ok = lines.where(ts.isNotNull() & (F.col("ingestTime") <= ts.cast("timestamp_ntz") + F.expr("INTERVAL 2 days")))
    expected = (ok.groupBy(F.date_trunc("hour", ts).alias("hour"),
                           F.coalesce(F.lower(F.btrim("platform")), F.lit("unknown")).alias("platform"))
                .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("receiptId").alias("receipts"),
                     F.sum(F.col("quantity") * F.col("unitPrice")).cast("long").alias("revenue")))
    assert got == {tuple(r) for r in expected.collect()}


def test_streaming_pair_counts_match_batch(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r["item_a"], r["item_b"]): r["pair_count"] for r in
           streams.streaming_pair_counts(spark, folder, str(tmp_path / "pairs")).collect()}
    first = R.first_per_receipt(read_table(spark, folder, "receipts"))
    sets = [sorted(set(r["items"])) for r in mining.M.baskets(first).collect()]
    expected = {}
    for s in sets:
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_plans_stay_in_the_jvm_without_cross_products(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for df in (mining.pair_rules_export(spark, folder), recommend.recommendation_refresh(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = mining.baskets(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "productNames" in schema and "cashierName" not in schema and "storeAddress" not in schema


def test_search_gram_index_and_regex_paths_match_brute_force(spark):
    from tillroll.operators import recommend as C

    names = ["Nước mắm Nam Ngư", "nước ngọt Pepsi", "Sữa chua Vinamilk", "Trà xanh 0 độ", "Bánh mì (kg)",
             "mì gói Hảo Hảo", "ab", "", "NƯỚC SUỐI", "cà phê sữa đá", "sữa sữa sữa", "gạo {kg}"]
    catalog = spark.createDataFrame([(i + 1, f"k{i}", n) for i, n in enumerate(names)],
                                    "product_id bigint, product_key string, product_name string")
    queries = ["nước", "NƯỚC ", "mì", "sữa|trà", "(kg)", "c.+ phê", "zzz", "ữa s", "bia[", "*", "", None,
               "nước", "xyzab", "a", "ab", "sữa sữa", "{kg}", "a{,2}b", "[[(]kg", "\tsữa\n", r"\w+ phê", "[a&&b]b", "}",
               "mì (gói|ly)", "(?i)sữa", "s[ữu]a chua", "sữa|nước (suối|ngọt)", "(sữa )+sữa", "^trà.*độ$", "pepsi|", "bia|bánh"]
    requests = spark.createDataFrame([(i + 1, q) for i, q in enumerate(queries)], "request_id bigint, query string")
    got = {}
    for r in C.search_catalog(catalog, requests, limit=3).collect():
        got.setdefault(r["request_id"], []).append(r["product_id"])
    for i, q in enumerate(queries):
        text = (q or "").strip().lower()
        try:
            pat = re.compile(text)
        except re.error:
            assert i + 1 not in got
            continue
        want = [pid for pid, n in enumerate(names, 1) if not text or pat.search(n.lower())][:3]
        assert sorted(got.get(i + 1, [])) == want, text


def test_searches_that_require_some_text_plan_no_nested_loop(spark):
    from tillroll.operators import recommend as C

    catalog = spark.createDataFrame([(1, "k1", "Nước mắm"), (2, "k2", "Sữa chua"), (3, "k3", "Trà sữa")],
                                    "product_id bigint, product_key string, product_name string")
    requests = spark.createDataFrame([(1, "nước"), (2, "sữa chua"), (3, "sữa|trà"), (4, "^sữa")], "request_id bigint, query string")
    patterns = C.search_patterns(requests).where("valid").select("q", "regex", C._required_texts(F.col("q")).alias("texts")).distinct()
    assert patterns.where("texts IS NULL").isEmpty()
    plan = C._indexed_matches(catalog.withColumn("_name", F.lower("product_name")), patterns, 5)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert sorted((r["q"], r["product_id"]) for r in plan.collect()) == [
        ("^sữa", 2), ("nước", 1), ("sữa chua", 2), ("sữa|trà", 2), ("sữa|trà", 3)]
