"""The ten-basket case worked by hand, and mining checked against brute force."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.operators import mining as M
from tillroll.operators import recommend as C

TEN = [["a", "b", "c"]] * 2 + [["a", "b"]] + [["a"]] + [["d", "e"]] * 2 + [["d"]] * 3 + [["f"]]


def baskets_df(spark, baskets):
    rows = [(str(i), " | ".join(b)) for i, b in enumerate(baskets)]
    return M.baskets(spark.createDataFrame(rows, "receiptId string, productNames string"))


def brute_itemsets(baskets, min_support, max_len):
    sets = [set(b) for b in baskets if b]
    n = len(sets)
    items = sorted(set().union(*sets)) if sets else []
    out = {}
    for k in range(1, (max_len or len(items)) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            c = sum(1 for s in sets if set(combo) <= s)
            if c / n >= min_support:
                out[combo] = c
                found = True
        if not found:
            break
    return out


def test_ten_baskets(spark):
    mined = M.mine_itemsets(baskets_df(spark, TEN), 0.2, 3)
    sets = {tuple(r["items"]): r["count"] for r in mined.itemsets.collect()}
    assert len(sets) == 10 and mined.transactions == 10 and mined.unique_items() == 6
    assert mined.rows >= len(sets)
    rules = M.association_rules(mined.itemsets, 0.3, 1.2, mined.rows)
    got = {(tuple(r["antecedents"]), tuple(r["consequents"])): r for r in rules.collect()}
    assert len(got) == 14
    assert sum(1 for a, c in got if len(a) == 1 and len(c) == 1) == 8
    assert sum(1 for a, c in got if len(c) == 2) == 3
    ab = got[(("a",), ("b",))]
    assert math.isclose(ab["confidence"], 0.75) and math.isclose(ab["lift"], 2.5)
    assert math.isclose(ab["leverage"], 0.18) and math.isclose(ab["conviction"], 2.8)
    assert got[(("b",), ("a",))]["conviction"] == float("inf")
    assert math.isclose(got[(("c",), ("b",))]["lift"], 10 / 3)
    tagged = {(r["antecedent"], r["consequent"]): r["strategy_tag"] for r in M.tagged_pair_rules(rules).collect()}
    assert tagged[("a", "b")] == "bundle_candidate" and tagged[("c", "b")] == "strong_bundle"
    assert M.bundles(rules).count() == 0 and M.shelf_stimulation(rules).count() == 0
    assert M.shelf_convenience(rules).count() == 8
    scores = {(r["antecedent"], r["product_key"]): r["score"] for r in C.rule_recommendations(rules).collect()}
    assert math.isclose(scores[("a", "b")], 0.601463, abs_tol=1e-6)
    assert math.isclose(scores[("b", "a")], 0.636396, abs_tol=1e-6)
    assert math.isclose(scores[("c", "b")], 0.873053, abs_tol=1e-6)
    assert ("e", "d") not in scores


def test_repeated_names_and_filler(spark):
    # made-up receipts: case and spacing variants, a filler line and an accented filler phrase
    rows = [("1", "Sữa  Tươi | sữa tươi | san pham bo sung 1"), ("2", "sản phẩm bổ sung | "), ("3", None)]
    got = M.baskets(spark.createDataFrame(rows, "receiptId string, productNames string")).collect()
    assert [(r["receiptId"], r["items"]) for r in got] == [("1", ["sữa tươi"]), ("2", ["sản phẩm bổ sung"])]


basket_strategy = st.lists(st.lists(st.sampled_from(list("abcdefg")), max_size=6), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(basket_strategy, st.sampled_from([0.1, 0.2, 0.35]), st.sampled_from([1, 2, 3, None]))
def test_itemsets_equal_brute_force(spark, baskets, min_support, max_len):
    expected = brute_itemsets([sorted(set(b)) for b in baskets], min_support, max_len)
    df = baskets_df(spark, [sorted(set(b)) for b in baskets if b] or [["a"]])
    if not any(baskets):
        return
    got = {tuple(r["items"]): r["count"] for r in M.frequent_itemsets(df, min_support, max_len).collect()}
    assert got == expected


def test_unbounded_matches_fpgrowth(spark):
    from pyspark.ml.fpm import FPGrowth

    rng = [sorted(set(b)) for b in TEN * 3 + [["a", "b", "c", "d"]] * 4]
    df = baskets_df(spark, rng)
    n = df.count()
    mine = {tuple(r["items"]): r["count"] for r in M.frequent_itemsets(df, 0.1, None).collect()}
    min_count = math.ceil(0.1 * n)
    fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n).fit(df.select("items"))
    ref = {tuple(sorted(r["items"])): r["freq"] for r in fp.freqItemsets.collect()}
    assert mine == ref and max(len(k) for k in mine) == 4


def test_pair_statistics_lift_is_symmetric(spark):
    rows = [("r1", 1, "a"), ("r1", 2, "b"), ("r2", 1, "a"), ("r2", 2, "c"), ("r3", 1, "b"), ("r3", 2, "a"),
            ("r3", 3, "a")]
    lines = spark.createDataFrame(rows, "receipt_id string, position int, product_key string")
    stats = {(r["item_a"], r["item_b"]): r for r in C.pair_statistics(lines).collect()}
    ab = stats[("a", "b")]
    assert ab["pair_count"] == 2 and math.isclose(ab["support"], 2 / 3)
    assert math.isclose(ab["confidence_ab"], 2 / 3) and math.isclose(ab["confidence_ba"], 1.0)
    assert math.isclose(ab["lift"], (2 / 3) / (1 * (2 / 3)))


def test_results_do_not_depend_on_partitioning(spark):
    df = baskets_df(spark, TEN * 5)
    a = Counter(tuple(r["items"]) for r in M.frequent_itemsets(df, 0.1, 3).collect())
    b = Counter(tuple(r["items"]) for r in M.frequent_itemsets(df.repartition(7), 0.1, 3).collect())
    assert a == b
    assert df.select(F.size("items")).count() == 50
