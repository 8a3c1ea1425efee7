"""Filter effects against running all orders document by document. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tillroll.llm import filter_audit

random.seed(4)
LONG = " ".join(f"w{k}" for k in range(210))
POOL = [None, "", "one", LONG, LONG + " #", "Ab " * 250, LONG.upper(), "a b\n" * 150, LONG + "\t$", " ".join(["x", "y"] * 100), " ".join(f"é{k}" for k in range(199))]


def failed(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {f for f, bad in checks.items() if bad}


def effects(rows: list[tuple], good: set, toxic: set) -> dict:
    """Every order applied to every document of every part."""
    docs = [(i, part or "", failed(text or "") | ({"E"} if i is not None and any(
        j is not None and j < i and (text or "") == (other or "") for j, other, _ in rows) else set())) for i, text, part in rows]
    out = {}
    for part in {p for _, p, _ in docs}:
        mine, shapley = [(i, f) for i, p, f in docs if p == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order):
                gone = [(i, bad) for i, bad in left if f in bad]
                left = [(i, bad) for i, bad in left if f not in bad]
                shapley[f] += len(gone)
                out[part, "".join(order), step + 1] = [len(left), len(gone), sum(f in bad for _, bad in mine) - len(gone), sum(bad == {f} for _, bad in mine),
                                                       sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_counts_equal_those_of_running_every_order(spark):
    rows = [(i, random.choice(POOL), random.choice(["en", "de", None, ""])) for i in range(120)]
    rows += [rows[3], rows[3], (3, LONG, "en"), (None, LONG, "en"), (None, None, "de")]
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 120, 2)] + [(4, 1, 1), (900, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, mask int").repartition(3)
    counts = filter_audit.mask_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in filter_audit.order_effects(counts).collect()}
    want = effects(rows, {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None})
    assert len(got) == 600 * 3 and got == want


def test_counters_do_not_run_into_each_other():
    most = (1 << 62) - 1
    removed = filter_audit.unpacked([(0b11111, most), (0b00001, 5)])
    first = [order[0] == "A" for order in filter_audit.ORDERS]
    assert removed[:, 0].tolist() == [most + 5 * a for a in first]
    assert removed[:, 1:].sum() == 5 * (len(first) - sum(first))


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.order_effects(filter_audit.mask_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
