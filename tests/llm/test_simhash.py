"""SimHash groups against comparing all fingerprints. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tillroll.llm import simhash

draw = random.Random(9)
VOCABULARY = ["".join(draw.choices("abcdefgéß", k=draw.randint(2, 8))) for _ in range(300)]


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int], radius: int = 2) -> list[int]:
    """The first of those that links reach, for each fingerprint."""
    values = np.array(prints, np.uint64)
    group = np.arange(len(values))
    links = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= radius, 1))
    while True:
        before = group.copy()
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if (before == group).all():
            return group.tolist()


def near(value: int, flips: int) -> int:
    for bit in draw.sample(range(64), flips):
        value ^= 1 << bit
    return value


def test_documents_are_grouped_as_by_comparing_all(spark):
    base = draw.choices(VOCABULARY, k=400)
    texts = [None, "", " \n", "One", "one", "one two", "Ärger", "a b c", *(" ".join(draw.choices(VOCABULARY, k=k)) for k in range(3, 60)),
             *(" ".join(f"new{k}" if i == k else w for i, w in enumerate(base)) for k in range(0, 400, 8)), " ".join(base).upper(), "very long " * 30_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(1, "", 0)], "doc_id long, text string, print int").repartition(3)
    prints = [fingerprint(t) for t in texts]
    group = components(prints)
    assert len(set(group[-52:-1])) < 40
    got = simhash.similar_documents(docs).collect()
    assert len(got) == len(texts) + 1
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}


@pytest.mark.parametrize("sections,block", [(1, 8192), (2, 40), (4, 8192), (4, 7), (8, 8192), (16, 3)])
def test_no_close_pair_is_missed_however_tiles_are_cut(spark, sections, block):
    values = {0, 2**64 - 1, *(draw.getrandbits(64) for _ in range(200))}
    for value in list(values)[:60]:
        values |= {near(value, k) for k in (1, 2, 3, 4)}
    crowd = draw.getrandbits(64)
    values |= {near(crowd, draw.randint(1, 5)) for _ in range(300)}
    values = sorted(values)
    rows = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "print long").repartition(5)
    pairs = [(values.index(int(np.int64(r["a"]).view(np.uint64))), values.index(int(np.int64(r["b"]).view(np.uint64))))
             for r in simhash.close_pairs(rows, sections, block=block).collect()]
    assert all(0 < (values[a] ^ values[b]).bit_count() <= 2 for a, b in pairs)
    group = list(range(len(values)))
    for _ in values:
        before = group[:]
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    assert group == components(values)


def test_more_fingerprints_get_more_sections():
    chosen = [simhash.sections_for(10**k) for k in range(2, 11)]
    assert chosen == sorted(chosen) and chosen[0] == 1 and chosen[-1] == 16


def test_an_empty_table_gives_an_empty_result(spark):
    assert simhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
