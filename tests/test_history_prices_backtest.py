"""Receipt versions, prices in other shops and the recommendation backtest. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from tillroll.operators import matching, recommend
from tillroll.operators.receipts import latest_per_receipt
from tillroll.plans import receipts
from tillroll.sources.tables import read_table

DAY = datetime.datetime(2025, 3, 1)


def sent(receipt: str | None, day: int, hour: int, amount: int | None, shop: str = "a") -> tuple:
    return receipt, DAY + datetime.timedelta(days=day, hours=hour), amount, shop


ARRIVALS = [sent("r1", 0, 1, 100), sent("r1", 0, 2, 150), sent("r1", 0, 2, 150), sent("r2", 0, 3, None), sent(None, 0, 1, 5), sent("r3", 1, 0, 70),
            sent("r1", 1, 5, 180, "b"), sent("r2", 3, 1, 30), sent("r1", 3, 2, 180), sent("r1", 3, 1, 999), sent("r2", 4, 0, 10), sent("r4", 4, 0, 1)]


def same(a, b) -> bool:
    columns = sorted(a.columns)
    return columns == sorted(b.columns) and sorted(map(str, rows_of(a.toPandas(), columns))) == sorted(map(str, rows_of(b.toPandas(), columns)))


@pytest.fixture
def arrivals(spark):
    return spark.createDataFrame(ARRIVALS, "receiptId string, ingestTime timestamp_ntz, finalAmount long, platform string")


def stored_files(folder) -> dict[str, float]:
    return {str(p): p.stat().st_mtime for p in folder.rglob("*.parquet")}


def test_history_grows_by_day_and_gives_back_every_day(spark, arrivals, tmp_path):
    history, day = tmp_path / "history", F.to_date("ingestTime")
    for days in ([0], [1, 2], [3], [4]):
        before = stored_files(history)
        receipts.append_history(arrivals.where(day.isin([(DAY + datetime.timedelta(days=d)).date() for d in days])), str(history))
        assert before.items() <= stored_files(history).items()
    everything = receipts.R.receipt_versions(arrivals).drop("replaced_from")
    assert same(receipts.history_table(spark, str(history)), everything)
    for d in range(5):
        date = (DAY + datetime.timedelta(days=d)).date()
        assert same(receipts.receipts_as_of(spark, str(history), date), latest_per_receipt(arrivals.where(day <= F.lit(date))))
    receipts.append_history(arrivals.where(day >= F.lit(DAY.date() + datetime.timedelta(days=3))), str(history))
    assert same(receipts.history_table(spark, str(history)), everything)


def test_versions_by_hand(arrivals):
    got = {(r["receiptId"], r["valid_from"].day): (r["valid_to"] and r["valid_to"].day, r["finalAmount"], r["amount_change"])
           for r in receipts.R.receipt_versions(arrivals).collect()}
    assert got == {("r1", 1): (2, 150, None), ("r1", 2): (4, 180, 30), ("r1", 4): (None, 180, 0), ("r2", 1): (4, None, None), ("r2", 4): (5, 30, None),
                   ("r2", 5): (None, 10, -20), ("r3", 2): (None, 70, None), ("r4", 5): (None, 1, None)}


def test_stored_history_equals_the_query_and_a_rerun_adds_nothing(spark, data_root, tmp_path):
    folder, history = os.path.join(data_root, "sf0.001"), str(tmp_path / "history")
    want = receipts.upsert_history(spark, folder)
    assert same(receipts.write_upsert_history(spark, folder, history), want)
    assert same(receipts.write_upsert_history(spark, folder, history), want)
    last = read_table(spark, folder, "receipts").agg(F.max(F.to_date("ingestTime"))).first()[0]
    assert same(receipts.receipts_as_of(spark, history, last).select(receipts.UPSERT_COLUMNS), receipts.receipt_upsert(spark, folder))


def test_prices_in_other_shops_equal_those_of_comparing_all_names(spark):
    draw = random.Random(6)
    stock = ["sữa", "sua", "tươi", "Bia", "lon", "330ml", "500ml", "hộp", "đường", "gà", "x2", "6", "ít", "to", "new", "kg"]
    rows = [(draw.choice(["s1", "s2", "s3", "unknown"]), draw.choice([" ", " - "]).join(draw.choices(stock, k=draw.randint(1, 9))), draw.randint(1, 9) * 1000)
            for _ in range(900)] + [("s1", "!!", 5), ("s2", "!!", 6), ("s1", "san pham", 5), ("s2", "san pham", 6)]
    plain = str.maketrans("ữươộườàí", "uuoouoai")
    price, want = {}, {}
    for shop, name, p in rows:
        if shop != "unknown" and name != "san pham":
            price[shop, name] = min(p, price.get((shop, name), p))
    words = {name: set(re.findall(r"[a-zđ0-9]+", name.lower().translate(plain))) for _, name in price}
    for (one, other) in combinations(price, 2):
        for (shop, name), (there, match) in ((one, other), (other, one)):
            a, b = words[name], words[match]
            if shop != there and a and b and len(a & b) / len(a | b) >= 0.8 and {w for w in a if re.search("[0-9]", w)} == {w for w in b if re.search("[0-9]", w)}:
                found = (-len(a & b) / len(a | b), price[there, match], match)
                want[shop, name, there] = min(found, want.get((shop, name, there), found))
    got = matching.cross_shop_prices(spark.createDataFrame(rows, "platform string, product_name string, unitPrice long").repartition(4))
    assert {tuple(r)[:3]: (-r["similarity"], r["other_price"], r["other_name"]) for r in got.collect()} == want
    assert len(want) > 100 and all(r["difference"] == r["other_price"] - r["price"] for r in got.collect())
    plan = got._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_backtest_by_hand(spark):
    lists = [("milk", 1, "bread", "association_rule"), ("milk", 2, "tea", "association_rule"), ("milk", 11, "salt", "association_rule"),
             ("tea", 1, "tea", "association_rule_pair"), ("tea", 2, "milk", "association_rule_pair")]
    baskets = [["bread", "milk"], ["milk", "salt"], ["tea", "salt"], ["milk"], ["bread", "milk"], ["milk", "tea"]]
    got = recommend.backtest(spark.createDataFrame(lists, "antecedent string, rank long, product_key string, source string"),
                             spark.createDataFrame([(b,) for b in baskets], "items array<string>"))
    assert {r["source"]: tuple(r)[1:] for r in got.collect()} == {
        "association_rule": (4, 3, 0.75), "association_rule_pair": (2, 1, 0.5), "none": (4, 0, 0.0)}


def test_pairs_of_a_huge_receipt_are_made_in_blocks(spark):
    lines = [("huge", f"p{k:03}") for k in range(90)] * 2 + [(f"r{i}", f"p{k:03}") for i in range(20) for k in range(i, i + 4)] + [("one", "p000")]
    table = spark.createDataFrame(lines, "receipt_id string, product_key string").repartition(3)
    whole, dealt = (recommend.pair_statistics(table, block=size) for size in (1000, 16))
    assert same(whole, dealt) and whole.count() == 90 * 89 // 2
    bought = table.distinct()
    large = spark.createDataFrame([("huge", 6)], "receipt_id string, blocks long")
    assert recommend.receipt_pairs(bought, large).count() == recommend.receipt_pairs(bought).count()


@pytest.mark.parametrize("pattern,texts", [
    ("sữa|trà", ["sữa", "trà"]), ("bia|bánh", ["bia", "bánh"]), ("^mì (gói|ly)", ["mì gói", "mì ly"]), ("(kg)", None), ("(xab)?yz", None), ("(xab)+yz", ["xab"]),
    ("a.*b", None), ("[abc]def", ["def"]), ("{kg}", ["{kg}"]), ("(?i)abc", None), ("abc|", None), ("", None)])
def test_texts_that_every_match_holds(pattern, texts):
    assert recommend.required_texts(pattern) == texts
