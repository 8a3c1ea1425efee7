"""Which documents packing puts next to each other. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tillroll.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def letters(draw: random.Random) -> str:
    return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=7))


@pytest.mark.parametrize("topics", [12, 40])
def test_documents_on_a_topic_share_sequences_wherever_they_are_stored(spark, topics):
    draw = random.Random(topics)
    common, own = [letters(draw) for _ in range(60)], [[letters(draw) for _ in range(40)] for _ in range(topics)]
    texts = [" ".join(draw.choices(own[i % topics], k=60) + draw.choices(common, k=60)) for i in range(topics * 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    rows = packing.pack_documents(docs, FILE).toPandas()
    rows["topic"] = rows["doc_id"] % topics
    most = rows.groupby(["sequence_id", "topic"])["length"].sum().groupby("sequence_id").max().sum()
    assert most / rows["length"].sum() > 0.8


def test_null_and_repeated_ids_are_kept(spark):
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(None, "one two"), (big, "three"), (big, "three"), (None, None)], "doc_id long, text string")
    rows = packing.pack_documents(docs, FILE).toPandas()
    ids = [r["doc_id"] for r in packing.pack_documents(docs, FILE).collect()]
    assert set(ids) == {None, big} and rows["length"].sum() == sum(len(packing.coder(FILE).encode(t)) // 2 + 1 for t in ("one two", "three", "three", ""))


def test_no_documents_fill_no_sequence(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).isEmpty()


def test_index_scores_are_those_of_the_formula():
    draw = np.random.default_rng(4)
    tokens = [draw.integers(0, 50, n).astype("<u2") for n in (0, 1, 30, 80, 200)]
    seen = np.array([sum(t in doc for doc in tokens) for t in range(50)])
    rarity = np.maximum(np.log((5 - seen + 0.5) / (seen + 0.5)), 0)
    index = packing.Index(tokens, rarity, 60.0)
    for i, asked in enumerate(tokens):
        want = [sum(rarity[t] * (c := (doc == t).sum()) * 2.2 / (c + 1.2 * (0.25 + 0.75 * len(doc) / 60)) for t in set(asked.tolist()) if t in doc) for doc in tokens]
        assert np.allclose(index.scores(i), want)
