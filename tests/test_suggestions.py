"""Basket suggestions, substitutes and assortment gaps against brute force. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tillroll.operators import matching, mining, suggest

STOCK = ["rau muống", "rau cải", "rau ngót", "thịt bò", "thịt heo", "thịt gà", "bia", "trà", "sữa", "bánh", "kẹo", "muối"]


def bought(receipts: int, seed: int) -> list[tuple[str, str, str]]:
    draw = random.Random(seed)
    rows = []
    for i in range(receipts):
        liked = draw.choice([STOCK[:5], STOCK[3:9], STOCK[6:]])
        goods = draw.sample(liked, draw.randint(1, len(liked))) + draw.sample(STOCK, draw.randint(0, 2))
        rows += [(draw.choice(["s1", " S1 "]) if i % 3 else "s2", f"r{i}", g) for g in goods]
    return rows + rows[:20]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(bought(160, 3), "platform string, receipt_id string, product_key string").repartition(4).cache()


def test_suggestions_equal_those_of_trying_every_rule(table):
    params = mining.MiningParams(0.03, 0.1, 1.1, 3)
    baskets = defaultdict(set)
    for _, receipt, goods in table.collect():
        baskets[receipt].add(goods)
    n, share = len(baskets), Counter()
    for basket in baskets.values():
        share.update(s for k in (1, 2, 3) for s in combinations(sorted(basket), k))
    want = {}
    for receipt, basket in baskets.items():
        best = {}
        for whole, count in share.items():
            for c in whole if len(whole) > 1 and count / n >= params.min_support else ():
                left = tuple(x for x in whole if x != c)
                confidence, popular = count / share[left], share[(c,)] / n
                if c in basket or not basket.issuperset(left) or popular >= 0.45 or confidence < 0.1 or confidence / popular < 1.1:
                    continue
                score = confidence * min(confidence / popular, 8) * math.sqrt(count / n) * max(0.05, (1 - popular) ** 1.5)
                best.setdefault(c, {})[left] = score
        ranked = sorted(best, key=lambda c: (-round(max(best[c].values()), 12), c))[:3]
        want |= {(receipt, rank): (c, best[c]) for rank, c in enumerate(ranked, 1)}
    got = {(r["receipt_id"], r["rank"]): r for r in suggest.basket_suggestions(table, params, top=3).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    for key, (product, rules) in want.items():
        assert got[key]["product_key"] == product and math.isclose(got[key]["score"], max(rules.values()))
        assert math.isclose(rules[tuple(got[key]["because"])], max(rules.values()))


@pytest.fixture(scope="module")
def meals(spark):
    """Most receipts hold one product of a kind with what goes with that kind."""
    draw = random.Random(4)
    rows = []
    for i in range(200):
        kind, side = draw.choice([(STOCK[:3], ["muối", "trà"]), (STOCK[3:6], ["bia", "bánh"]), (STOCK[6:9], ["kẹo"])])
        rows += [(draw.choice(["s1", " S1 "]) if i % 3 else "s2", f"r{i}", g) for g in {draw.choice(kind), draw.choice(side), draw.choice(STOCK)}]
    return spark.createDataFrame(rows, "platform string, receipt_id string, product_key string").repartition(4).cache()


def test_substitutes_equal_those_of_comparing_all_products(meals):
    kinds = {g: "Rau" if g.startswith("rau") else "Thit" if g.startswith("thịt") else "DoUong" if g in ("bia", "trà", "sữa") else "Khac" for g in STOCK}
    want = {}
    for shop in ("s1", "s2"):
        baskets = defaultdict(set)
        for platform, receipt, goods in meals.collect():
            if platform.strip().lower() == shop:
                baskets[receipt].add(goods)
        n, share = len(baskets), Counter()
        for basket in baskets.values():
            share.update(s for k in (1, 2) for s in combinations(sorted(basket), k))
        weight = defaultdict(float)
        for a, b in combinations(sorted(STOCK), 2):
            lift = share[a, b] * n / max(share[(a,)] * share[(b,)], 1)
            if lift >= 1.1:
                weight[a, b] = weight[b, a] = math.log(lift)
        for a in STOCK:
            found = []
            for b in STOCK:
                common = sum(weight[a, x] * weight[b, x] for x in STOCK)
                if a != b and kinds[a] == kinds[b] and not weight[a, b] and common > 0 and share[(b,)] / n < 0.45:
                    found.append((-common / math.sqrt(sum(weight[a, x] ** 2 for x in STOCK) * sum(weight[b, x] ** 2 for x in STOCK)), b))
            found.sort(key=lambda f: (round(f[0], 12), f[1]))
            want |= {(shop, a, rank): (b, kinds[a], -s) for rank, (s, b) in enumerate(found, 1)}
    got = {(r["platform"], r["product_key"], r["rank"]): tuple(r)[3:] for r in suggest.substitute_products(meals).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2]) for k in want)


def test_links_of_huge_receipts_are_the_same_in_blocks(table):
    whole, dealt = ({tuple(r)[:3] for r in suggest.shop_links(table, block=size)[0].collect()} for size in (100, 3))
    assert whole == dealt and whole


def test_nothing_is_suggested_without_receipts(table):
    assert suggest.basket_suggestions(table.limit(0)).isEmpty() and suggest.substitute_products(table.limit(0)).isEmpty()


def test_gaps_equal_those_of_comparing_all_names(spark):
    draw = random.Random(8)
    stock = ["sua", "Bia", "lon", "330ml", "500ml", "tra", "x2"]
    rows = [(draw.choice(["s1", "s2", "s3", "unknown"]), draw.choice([" ", " - "]).join(draw.choices(stock, k=draw.randint(1, 6))), draw.randint(1, 9) * 1000,
             draw.randint(1, 4)) for _ in range(250)] + [("s1", "!!", 5, 1), ("s2", "??", 6, 1), ("s1", "san pham", 5, 1)]
    known = [r for r in rows if r[0] != "unknown" and r[1] != "san pham"]
    words = {r[1]: frozenset(re.findall("[a-z0-9]+", r[1].lower())) for r in known}

    def match(a: str, b: str) -> bool:
        one, two = words[a], words[b]
        numbers = [{w for w in s if re.search("[0-9]", w)} for s in (one, two)]
        return a == b or bool(one and two) and len(one & two) >= 0.8 * len(one | two) and numbers[0] == numbers[1]

    want = defaultdict(list)
    for name in words:
        shops = {r[0] for r in known if match(name, r[1])}
        prices, ratings = [r[2] for r in known if r[1] == name], [r[3] for r in known if r[1] == name]
        for shop in {"s1", "s2", "s3"} - shops:
            want[shop].append((-len(shops), -max(ratings), name, min(prices), max(prices)))
    got = matching.assortment_gaps(spark.createDataFrame(rows, "platform string, product_name string, unitPrice long, rating_count long").repartition(4))
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        (shop, rank, name, -shops, -rating, low, high) for shop, gaps in want.items() for rank, (shops, rating, name, low, high) in enumerate(sorted(gaps), 1))
