"""Fill-in-middle texts against a plain computation, and back. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm import fill_middle

random.seed(11)
ALPHABET = ["ab", "Word", " ", "\n", "é", "漢", "🙂", "<", "P>", "1", "-", "́"]
TEXTS = [None, "", "a", "é", "\n", "a <P> b", "<M>", "<", "<<P", "one two", "漢字" * 50, "x" * 9000,
         *("".join(random.choices(ALPHABET[:8], k=random.randint(1, 80))) for _ in range(150)),
         *("".join(random.choices(ALPHABET, k=random.randint(1, 40))) for _ in range(60)), "long text " * 20_000]


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    parts = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 90:
        return len(parts), "plain", None, None, text
    first, last = sorted((a % (len(parts) + 1), b % (len(parts) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (parts[:first], parts[first:last], parts[last:]))
    form = "spm" if d % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(parts), form, len(prefix), len(middle), output


def test_texts_are_cut_as_by_hand_and_come_back(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id at all", "kept"), (5, "again", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    made = fill_middle.with_middle_last(docs).select("*", fill_middle.restored(F.col("filled.output"), F.col("filled.form")).alias("back"))
    got = made.collect()
    assert len(got) == len(rows) and {r["output"] for r in got} == {"kept"}
    forms = set()
    for r in got:
        f = r["filled"]
        forms.add(f["form"])
        assert tuple(f)[:5] == expected(r["doc_id"], r["text"]), r["doc_id"]
        assert f["output_sha256"] == hashlib.sha256(f["output"].encode()).hexdigest()
        assert r["back"] == (r["text"] or "")
    assert forms == {"plain", "psm", "spm"}


@pytest.mark.parametrize("form", ["psm", "spm"])
def test_every_cut_of_a_text_is_undone(form):
    text = "<a é<".encode()
    starts, _ = fill_middle.units(text)
    edges = [*starts.tolist(), len(text)]
    whole = fill_middle.Piece(memoryview(text), 0, len(text))
    for i, a in enumerate(edges):
        for b in edges[i:]:
            output = fill_middle.written(fill_middle.arranged(whole.split(a, b), form))
            assert fill_middle.written(fill_middle.restored_pieces(output, form)) == text


def test_an_empty_table_gives_an_empty_result(spark):
    assert fill_middle.with_middle_last(spark.createDataFrame([], "doc_id long, text string")).count() == 0
