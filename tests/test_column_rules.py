"""Hand-worked cases for the shared column rules and listing operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.functions import text as T
from tillroll.operators import listings as L


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_whole_number_parsing(spark):
    got = one_col(spark, ["12.7", "-5", "1,000", "25.000", "", None, "ask", "1500000", " 42 "], T.parse_whole)
    assert got == [12, 0, 0, 25, 0, 0, 0, 1500000, 42]


def test_labels(spark):
    # made-up brand spellings covering punctuation, digits-only and padding
    got = one_col(spark, ["P/S", "Kellogg's", "333", "-Omo.", None, "  KELO. ", "a" * 100], T.label)
    assert got == ["p/s", "kelloggs", "unknown", "omo", "unknown", "kelo", "a" * 80]


def test_clean_text_replaces_odd_blanks(spark):
    got = one_col(spark, ["\ufeffSữa  tươi\t\x01x ", None, "   "], lambda c: T.clean_text(c, lower=True))
    assert got == ["sữa tươi x", "", ""]


def test_item_key_keeps_accents(spark):
    assert one_col(spark, ["Sữa  Tươi", "sữa tươi", "  A　B  "], T.item_key) == ["sữa tươi", "sữa tươi", "a b"]


def test_fold_keeps_d_stroke(spark):
    assert one_col(spark, ["Điện gia dụng", "  Cà  Chua ", "Bình xịt"], T.fold) == ["đien gia dung", "ca chua", "binh xit"]


def test_day_first_times(spark):
    got = one_col(spark, ["31/02/2025 10:00", "5/3/2025 9:07", "05/03/25 09:07", "05/03/2025 24:00", None],
                  T.parse_day_first)
    assert got[0] is None and got[2] is None and got[3] is None and got[4] is None
    assert (got[1].month, got[1].day, got[1].hour, got[1].minute) == (3, 5, 9, 7)


def test_base_id_and_platform_key(spark):
    df = spark.createDataFrame(
        [("77_v2", "p", "WINMART_PLUS", None, None), ("77_v2_v3", "p", None, "Lotte", None),
         ("77_V2", "p", "", "", "fmcg"), ("", "Cà Chua", None, None, None)],
        "product_id string, product_name string, platform string, source_platform string, shop_type string")
    rows = L.key_listings(df).select("base_id", "platform_key").collect()
    assert [tuple(r) for r in rows] == [("77", "winmart"), ("77_v2", "lotte"), ("77_V2", "fmcg"),
                                        ("ca chua", "unknown")]


def test_appliances_and_categories(spark):
    df = spark.createDataFrame(
        [("máy xay", "x"), ("sốt mayonnaise", "x"), ("a", "dien gia dung"), ("a", "Điện gia dụng")],
        "name string, category string")
    flags = [r[0] for r in df.select(L.is_appliance(F.col("name"), F.col("category"))).collect()]
    assert flags == [True, False, True, False]
    names = ["cà chua", "thịt heo", "bơ lạt", "bánh tráng", "kẹo", "kẹo"]
    cats = ["", "", "", "", "", "FMCG"]
    df = spark.createDataFrame(list(zip(names, cats)), "name string, raw string")
    got = [r[0] for r in df.select(L.classify(F.col("name"), F.col("raw"))).collect()]
    assert got == ["Rau", "Thit", "Thit", "DoUong", "Khac", "DoUong"]


def test_robust_prices(spark):
    rows = [("a", 20000), ("a", 21000), ("a", 200000), ("b", 20000), ("b", 260000), ("c", 1000), ("c", 1001),
            ("d", 1001), ("d", 1002)]
    df = spark.createDataFrame(rows, "product_key string, sale_price bigint")
    got = {r["product_key"]: r["robust_price"] for r in L.robust_prices(df).collect()}
    assert got == {"a": 20000, "b": 140000, "c": 1000, "d": 1002}


def test_price_caps(spark):
    rows = [(1000001, "x"), (1000000, "x"), (300000, "x"), (250000, "x"), (500, "x"), (0, "x"),
            (200000, "bình xịt"), (180000, "bình xịt")]
    df = spark.createDataFrame(rows, "p bigint, name string")
    got = [r[0] for r in df.select(L.cap_price(F.col("p"), F.col("name"))).collect()]
    assert got == [100000, 100000, 30000, 250000, 1000, 0, 20000, 180000]


def test_sold_by_weight(spark):
    rows = [("cam 1 kg", "Khac"), ("cam túi 1 kg", "Khac"), ("cà chua", "Rau"), ("thịt heo", "Thit"), ("kẹo", "Khac")]
    df = spark.createDataFrame(rows, "name string, category string")
    got = [r[0] for r in df.select(L.sold_by_weight(F.col("name"), F.col("category"))).collect()]
    assert got == [True, False, True, True, False]


def test_folded_texts_are_computed_once(spark):
    """Removing accents is the dearest of the text rules; each keyword must not do it anew."""
    names = spark.createDataFrame([("Máy xay", "Đồ điện"), ("Cà rốt", "")], "name string, category string")
    found = names.select(L.is_appliance(names.name, names.category).alias("appliance"),
                         L.classify(names.name, names.category).alias("kind"))
    assert [tuple(r) for r in found.collect()] == [(True, "Khac"), (False, "Rau")]
    assert found._jdf.queryExecution().analyzed().toString().count("translate(") == 4
