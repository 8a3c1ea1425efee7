"""Each text operator against a plain computation over small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from tillroll.llm import bytehash, chat, exact_dedup, near_dedup, packing, pieces, quality_classifier, quality_rules
from tillroll.llm import sharding, suffix_dedup, url_rules
from tillroll.llm.bloom import bits_of, without

random.seed(5)
WORDS = ["".join(random.choices("abcdefghiéß", k=random.randint(2, 9))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n))


BASE = prose(300)
SHARED = prose(120)
TEXTS = [None, "", "  \n", "one", "One ", BASE, BASE, BASE.replace(" ", "  ", 3), BASE + " tail", prose(150) + SHARED, SHARED + prose(90),
         "ab " * 400, "漢字" * 900, prose(6000), BASE.upper(), *(prose(random.randint(1, 200)) for _ in range(25))]
ROWS = [(i, t, "extra") for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, hit string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_are_cut_as_by_comparing_all_windows(docs):
    data, seen = [(t or "").encode() for t in TEXTS], Counter()
    for b in data:
        seen.update(b[i:i + 400] for i in range(len(b) - 399))
    got = {r["doc_id"]: r for r in suffix_dedup.without_repeats(docs).collect()}
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if seen[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        assert (bytes(got[i]["kept_bytes"]), got[i]["n_removed"]) == (kept, gone.sum()), i


def test_exact_duplicates(docs):
    prints = [hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for t in TEXTS]
    for r in exact_dedup.duplicate_groups(docs).collect():
        p = prints[r["doc_id"]]
        assert (r["text_sha256"], r["keep_id"], r["group_size"]) == (p, prints.index(p), prints.count(p))
    first = exact_dedup.first_of_equals(docs)
    assert first.columns == docs.columns
    assert sorted(r["doc_id"] for r in first.collect()) == sorted({prints.index(p) for p in prints})


def test_near_duplicates_equal_all_pairs(docs):
    sets = []
    for t in TEXTS:
        w = words((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def groups_of(sets: list[set]) -> list[int]:
    """For each set, the first one that links of 85 percent overlap reach."""
    group = list(range(len(sets)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if (common := len(a & b)) and 100 * common >= 85 * (len(a) + len(b) - common):
                x, y = root(i), root(j)
                group[max(x, y)] = min(x, y)
    return [root(i) for i in group]


def test_a_large_family_just_under_the_threshold_is_joined_by_its_few_links(spark):
    draw, texts = random.Random(3), []
    for doc in range(500):
        changed = set(draw.sample(range(200), 2))
        texts.append([f"new{doc}k{k}" if k in changed else f"w{k}" for k in range(200)])
    want = groups_of([{tuple(w[k:k + 5]) for k in range(196)} for w in texts])
    family = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string").repartition(4)
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(family).collect()} == dict(enumerate(want))


def test_no_link_of_a_crowded_family_is_lost(spark):
    """Three changed words a text leave most pairs far under the threshold; the few links are anywhere in the family."""
    draw, texts = random.Random(8), []
    for doc in range(3000):
        changed = set(draw.sample(range(200), 3))
        texts.append([f"new{doc}k{k}" if k in changed else f"w{k}" for k in range(200)])
    # Texts of one family overlap by 85 percent if they keep enough of its 196 passages in common.
    keeps = np.array([[all(w[j] == f"w{j}" for j in range(k, k + 5)) for k in range(196)] for w in texts], np.float32)
    common = keeps @ keeps.T
    links = np.argwhere(np.triu(100 * common >= 85 * (392 - common), 1))
    want = list(range(3000))
    for _ in range(50):
        for i, j in links:
            want[i] = want[j] = min(want[i], want[j])
    assert len(set(want)) < 2900
    family = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string").repartition(4)
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(family).collect()} == dict(enumerate(want))


def test_the_pipeline_drops_copies_that_share_four_fifths(spark):
    base = [f"w{k}" for k in range(200)]
    changed = [f"new{k}" if k in (20, 60, 100, 140) else w for k, w in enumerate(base)]
    pair = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_dedup.near_duplicates(pair).where("kept").count() == 2
    assert [r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, pair, "").collect()] == [1]


def test_the_pipeline_cuts_shared_passages_of_sixty_words(spark):
    """The texts are made up; the passage they share is longer than 50 words and shorter than 400 bytes."""
    own, passage = [prose(100) + " " for _ in range(2)], " ".join(w[:5] for w in random.choices(WORDS, k=60))
    assert 200 < len(passage.encode()) < 400
    both = spark.createDataFrame([(i, t + passage) for i, t in enumerate(own)], "doc_id long, text string")
    rest = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_shared_passages(spark, both, "").collect()}
    assert [rest[i].strip() for i in (0, 1)] == [t.strip() for t in own]


def test_an_id_of_many_pairs_enters_the_filter_once(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(near_dedup, "bits_of", lambda ids, column: taken.append(ids.count()) or bits_of(ids, column))
    texts = spark.createDataFrame([(i, f"made up text {i}") for i in range(3)], "id long, text string")
    sets = near_dedup.shingle_sets(texts, spark.createDataFrame([(i % 2,) for i in range(50)], "id long"))
    assert taken == [2] and {0, 1} <= {r["id"] for r in sets.collect()}


def test_members_of_a_small_band_always_meet(spark):
    """Without adaptive execution, tasks begin wherever the ranges of bands are cut."""
    rows = [(2 * band + k, 10, bytes(near_dedup.BANDS * near_dedup.ROWS), band) for band in range(300) for k in (0, 1)]
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        banded = spark.createDataFrame(rows, "id long, n_shingles long, sketch binary, band long").repartition(5)
        assert near_dedup.similar_pairs(banded, 85).count() == 300
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_a_worker_holds_few_texts_at_once():
    texts = ["ab " * 1000, None, "é" * 300_000, *["word " * 500] * 400]
    groups = list(bytehash.encoded_groups(texts))
    assert [b for _, g in groups for b in g] == [(t or "").encode() for t in texts]
    assert all(sum(map(len, g)) <= bytehash.GROUP_BYTES or len(g) == 1 for _, g in groups)
    near_dedup.RangeHasher(np.zeros(1 << 21, np.uint8))
    assert all(len(table) <= bytehash._KEPT_POWERS for table in bytehash._powers.values())


def test_shingles_are_told_apart_by_all_bits_of_their_hashes(monkeypatch):
    high = np.arange(100, dtype=np.uint64) << np.uint64(32)
    monkeypatch.setattr(near_dedup, "shingles", lambda blobs: (np.r_[high, high + np.uint64(1)], np.repeat([0, 1], 100)))
    a, b = next(near_dedup._sets(iter([pd.DataFrame({"id": [1, 2], "text": ["a", "b"]})])))["shingles"]
    assert near_dedup._linked(pd.Series([a, a]), pd.Series([a, b]), 85).tolist() == [True, False]


def test_links_in_a_long_chain_form_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long").repartition(7)
    assert {r["node"]: r["up"] for r in near_dedup.connected(links).collect()} == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_conversations_that_longer_ones_begin_with_go(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(c, k, *t) for c, n in ((1, 1), (2, 3), (3, 2), (4, 3)) for k, t in enumerate(talk[:n])]
    rows += [rows[0], (5, 0, "user", "<|im_end|>")]
    got = {r["conv_id"]: r for r in chat.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {2, 5} and got[2]["copies"] == 2 and got[2]["n_turns"] == 3
    assert got[5]["text"].count("<|im_end|>") == 1


def test_each_turn_without_an_id_is_a_conversation(spark):
    rows = [(None, 0, "user", "one"), (None, 1, "user", "two"), (None, 0, "user", "two"), (None, 0, "user", "hi"), (7, 0, "user", "hi"), (7, 1, "user", "more")]
    got = chat.maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["conv_id"] or 0, r["copies"], r["n_turns"]) for r in got) == [(0, 1, 1), (0, 2, 1), (7, 1, 2)]


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, ours = sentencepiece.SentencePieceProcessor(model_file=path), pieces.piece_coder(path)
    for text in [*TEXTS, "  a  b\nc  ", "x\t\r\n é", "<s>"]:
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text or "")
        assert ours.decode(ids) == (text or "")


def test_packing_places_each_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = [np.array([*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in TEXTS]
    rows = packing.pack_documents(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    assert all(zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in rows.itertuples())
    assert rows.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) for i, x in enumerate(ids)}
    sizes = rows.groupby("sequence_id")["length"]
    assert ((sizes.cumsum() - rows["length"]) == rows["offset"]).all()
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sizes.sum())


def test_rule_weights_are_the_best_ones():
    """At the minimum, the loss of a used rule falls by just the penalty, and that of an unused one by less."""
    draw = np.random.default_rng(3)
    met = (draw.random((400, 6)) > 0.5).astype(float)
    label = (met[:, 0] + met[:, 1] + draw.random(400) > 1.7).astype(float)
    weights = quality_classifier.lasso_weights(met, label, 0.02)
    slope = met.T @ (1 / (1 + np.exp(-weights[0] - met @ weights[1:])) - label) / 400
    used = weights[1:] != 0
    assert used[:2].all() and not used.all()
    assert np.allclose(slope[used], -0.02 * np.sign(weights[1:][used]), atol=1e-4)
    assert (np.abs(slope[~used]) <= 0.0201).all()


def test_rules_and_classifier_tell_junk_from_prose(spark):
    good = [(i, prose(120) + ".", 1) for i in range(150)]
    bad = [(i, " ".join(w + "$$$" for w in words(prose(120))), 0) for i in range(150, 260)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int").repartition(2)
    labels = table.select("doc_id", "quality")
    model = quality_classifier.fit_classifier(table, labels)
    rows = quality_classifier.with_score(table, model).where(quality_classifier.held_out(table["doc_id"])).collect()
    assert len(rows) > 50 and all((r["score"] >= 0.5) == (r["quality"] == 1) for r in rows)
    judged = quality_rules.judge_texts(table, quality_rules.fit_rules(table, labels)).collect()
    assert np.mean([r["rules"]["kept"] == (r["quality"] == 1) for r in judged]) > 0.95


def test_shards(docs):
    rows = sharding.shard_documents(docs, 24).toPandas()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert set(rows["grown_shard"][rows["grown_shard"] != rows["shard"]]) <= {24}


def test_url_rules(spark):
    urls = {None: None, "x": None, "http://A.Example.com/en/1?q": "example.com/en/", "http://a.www.example.com/en/": "www.example.com/en/",
            "http://b.com": None, "http://b.com/": "com/", "ftp://x.net/es/": "net/es/", "http://x.net/esp/": None}
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r["page_id"]: r["rule"] for r in rows} == dict(enumerate(urls.values()))


@pytest.mark.parametrize("job", [suffix_dedup.with_text_cut, exact_dedup.duplicate_groups, exact_dedup.first_of_equals,
                                 near_dedup.near_duplicates, sharding.shard_documents,
                                 lambda d: without(d, "doc_id", d.select("doc_id"))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
