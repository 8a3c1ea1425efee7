"""Near-duplicate groups from SuperMinHash signatures.

A document's set holds its distinct 5-word shingles. Documents are linked when their sets
overlap by a given percentage (85) or more, and a group is what links connect. The steps:

1. A signature gives each shingle a random permutation of ranks and keeps the smallest rank per place, which
   varies less than independent minima. A text's signature is complete once no later rank can
   lower it, after a few ranks for all but short texts.
2. Documents with equal sets are one class and go on as one.
3. Signatures are cut in bands. Classes that share a band are sorted next to each other across
   the cluster, so that a band thousands of copies share is spread over many tasks. Each is compared
   with its neighbours and with the most central one nearby, by signature.
4. Pairs that look similar are confirmed on their full sets.
5. Links are joined to groups by union-find in each task, then by following parents across tasks.
6. In crowded bands that still hold several groups, all classes of different groups are compared on their full
   sets. Such a band is dealt out in blocks, and each pair of blocks is a task of its own that returns
   only the links that join groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bloom import bits_of, with_hit
from tillroll.llm.bytehash import RangeHasher, encoded_groups, mix
from tillroll.llm.tables import kept, read
from tillroll.llm.text_stats import word_bounds

SHINGLE_WORDS = 5
#: Percent of the union that two sets must share to be linked, if nothing else is asked for.
OVERLAP = 85
BANDS, ROWS = 24, 5
#: Classes in a band that are all compared with each other; in larger bands each meets its neighbours and a centre.
NEIGHBOURS = 8
#: Neighbours on each side that a class of a larger band meets at first.
FIRST_NEIGHBOURS = 2
#: Shingles in a block of a crowded band, and what a text counts besides its own.
BLOCK_SHINGLES, TEXT_SHINGLES = 1 << 18, 256

_PLACES = BANDS * ROWS
_RANK_BITS = 24


def shingles(blobs: Sequence[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, with the text's number.

    Words stand between blanks; A-Z count as a-z. A text with fewer than ``size``
    words has its whole sequence as one shingle, a text without words has none.
    """
    data = np.frombuffer(b"\n".join([*blobs, b""]), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    start, end = word_bounds(data)
    of = np.searchsorted(np.cumsum([len(b) + 1 for b in blobs]), start, side="right")
    words = RangeHasher(data).ranges(start, end)
    n = np.bincount(of, minlength=len(blobs))
    first = np.cumsum(n) - n
    length = np.minimum(n, size)
    starts = np.flatnonzero(np.arange(len(words)) <= (first + n - length)[of])
    of = of[starts]
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(size):
        more = length[of] > i
        hashes = np.where(more, mix(hashes + words[np.minimum(starts + i, len(words) - 1)]), hashes)
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.r_[True, (np.diff(hashes) != 0) | (np.diff(of) != 0)][:len(of)]
    return hashes[new], of[new]


def signatures(hashes: np.ndarray, of: np.ndarray, texts: int, places: int = _PLACES) -> np.ndarray:
    """SuperMinHash signatures: ``places`` values a text, equal where the same shingle has the lowest rank."""
    low = np.full((texts, places), np.iinfo(np.uint32).max, np.uint32)
    flat = low.reshape(-1)
    turn = np.tile(np.arange(places, dtype=np.uint8), (len(hashes), 1))
    for step in range(places):
        drawn = mix(hashes + np.uint64(0x9E3779B97F4A7C15 * (step + 1) & (2**64 - 1)))
        rows = np.arange(len(hashes))
        other = step + (drawn >> np.uint64(32)).astype(np.int64) % (places - step)
        place = turn[rows, other]
        turn[rows, other] = turn[rows, step]
        rank = (drawn & np.uint64((1 << _RANK_BITS) - 1)).astype(np.uint32) + np.uint32(step << _RANK_BITS)
        np.minimum.at(flat, of * places + place, rank)
        # A text is done when each place has a rank that later steps can't go below.
        left = (low.max(axis=1) >= (step + 1) << _RANK_BITS)[of]
        if not left.all():
            hashes, of, turn = hashes[left], of[left], turn[left]
        if not len(hashes):
            break
    return low


def _bands(signature: np.ndarray) -> np.ndarray:
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(signature), 0)
    for i in range(ROWS):
        keys = mix(keys + signature[:, i::ROWS].astype(np.uint64))
    return keys.view(np.int64)


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, blobs in encoded_groups(batch["text"]):
            hashes, of = shingles(blobs)
            n = np.bincount(of, minlength=len(blobs))
            sums = np.zeros(len(blobs), np.uint64)
            np.add.at(sums, of, mix(hashes))
            signature = signatures(hashes, of, len(blobs))
            some = n > 0
            yield pd.DataFrame({
                "id": batch["id"].iloc[first:first + len(blobs)].to_numpy(), "n_shingles": n, "whole": sums.view(np.int64),
                "bands": [list(x) if s else [] for x, s in zip(_bands(signature), some)],
                "sketch": [x.tobytes() for x in signature.astype(np.uint8)]})


def min_agreeing(overlap: int) -> int:
    """Signature places that must agree before sets are compared: four deviations below the overlap asked for."""
    share = overlap / 100
    return int(_PLACES * share - 4 * (_PLACES * share * (1 - share)) ** 0.5)


def _neighbours(batches: Iterator[pd.DataFrame], overlap: int) -> Iterator[pd.DataFrame]:
    """Pairs that look similar among rows sorted by band.

    In bands of more than ``NEIGHBOURS`` + 1 rows, a row meets ``FIRST_NEIGHBOURS`` on each side.
    """
    before, enough = None, min_agreeing(overlap)
    for batch in batches:
        batch = batch if before is None else pd.concat([before, batch], ignore_index=True)
        before = batch.iloc[-NEIGHBOURS:]
        band, ids, n = batch["band"].to_numpy(), batch["id"].to_numpy(), batch["n_shingles"].to_numpy()
        sketch = np.frombuffer(b"".join(batch["sketch"]), np.uint8).reshape(-1, _PLACES)
        first = np.flatnonzero(np.r_[True, np.diff(band) != 0])
        size = np.diff(np.r_[first, len(band)])
        of = np.repeat(np.arange(len(first)), size)
        near, left, right = np.zeros(len(band)), [], []

        def compared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            agree = np.concatenate([(sketch[a[i:i + 20_000]] == sketch[b[i:i + 20_000]]).sum(axis=1)
                                    for i in range(0, len(a), 20_000)] or [np.zeros(0, int)])
            alike = (agree >= enough) & (100 * np.minimum(n[a], n[b]) >= overlap * np.maximum(n[a], n[b]))
            left.append(a[alike])
            right.append(b[alike])
            return agree

        for step in range(1, NEIGHBOURS + 1):
            a = np.flatnonzero(band[:-step] == band[step:]) if step < len(band) else np.zeros(0, int)
            if step > FIRST_NEIGHBOURS:
                a = a[size[of[a]] <= NEIGHBOURS + 1]
            agree = compared(a, a + step)
            np.add.at(near, a, agree)
            np.add.at(near, a + step, agree)
        best = np.lexsort((-near, of))[first]
        rest = np.flatnonzero((size[of] > NEIGHBOURS + 1) & (best[of] != np.arange(len(band))))
        compared(rest, best[of[rest]])
        a, b = ids[np.concatenate(left)], ids[np.concatenate(right)]
        yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()


def similar_pairs(banded: DataFrame, overlap: int) -> DataFrame:
    """Pairs (a, b) of ids that share a band and look similar; in crowded bands, only those among neighbours.

    Only crowded bands may be spread over several tasks. The others stay whole, as their members meet nowhere else.
    """
    kind = banded.schema["id"].dataType.simpleString()
    crowded = kept(banded.groupBy("band").count().where(F.col("count") > NEIGHBOURS + 1).select("band", F.lit(True).alias("crowded")), "crowded-bands")
    place = F.when(F.col("crowded"), F.struct("sketch", "id"))
    near = banded.join(crowded, "band", "left").repartitionByRange("band", place).drop("crowded").sortWithinPartitions("band", "sketch", "id")
    return near.mapInPandas(lambda batches: _neighbours(batches, overlap), f"a {kind}, b {kind}").distinct()


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, blobs in encoded_groups(batch["text"]):
            hashes, of = shingles(blobs)
            parts = np.split(hashes, np.searchsorted(of, np.arange(1, len(blobs))))
            yield pd.DataFrame({"id": batch["id"].iloc[first:first + len(blobs)].to_numpy(), "shingles": [p.tobytes() for p in parts]})


def _linked(first: pd.Series, second: pd.Series, overlap: int) -> pd.Series:
    out = []
    for x, y in zip(first, second):
        a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = np.sort(np.concatenate([a, b]), kind="stable")
        common = int((both[1:] == both[:-1]).sum())
        out.append(100 * common >= overlap * (len(a) + len(b) - common))
    return pd.Series(out, dtype=bool)


def shingle_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Id and shingles of the ``texts`` (id, text) whose id is in ``ids``, and of a few others.

    Members of large groups come once for each band and pair in ``ids``; the filter takes each once.
    """
    needed = with_hit(texts, "id", kept(bits_of(ids.distinct(), "id"), "needed-ids"), "hit").where("hit").select("id", "text")
    return kept(needed.mapInPandas(_sets, f"id {texts.schema['id'].dataType.simpleString()}, shingles binary"), "shingle-sets")


def confirmed_links(texts: DataFrame, pairs: DataFrame, overlap: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap enough. ``texts`` has id and text."""
    def linked(first: pd.Series, second: pd.Series) -> pd.Series:
        return _linked(first, second, overlap)

    sets = shingle_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    full = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    return full.where(F.pandas_udf(linked, "boolean")("set_a", "set_b")).select("a", "b")


def common_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each text of ``left`` has in common with each of ``right``; both hold places in ``sets``."""
    of = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles of one text alone are in no overlap.
    several = n[column] > 1
    of, column = of[several], (np.cumsum(n > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        start, end = np.searchsorted(column, [a, a + 1024])
        has = np.zeros((len(sets), 1024), np.float32)
        has[of[start:end], column[start:end] - a] = 1
        common += has[left] @ has[right].T
    return common


def _joining_links(rows: pd.DataFrame, overlap: int) -> pd.DataFrame:
    """Links that join the groups of two blocks, and no more of them than it takes."""
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    n = np.array([len(x) for x in sets])
    names, group = np.unique(rows["group"].to_numpy(), return_inverse=True)
    first = (rows["block"] == rows["one"]).to_numpy()
    left, right = np.flatnonzero(first), np.flatnonzero(~first if (rows["one"] != rows["other"]).any() else first)
    out = []
    if len(left) and len(right) and len(names) > 1:
        common = common_shingles(sets, left, right)
        joined = np.arange(len(names))
        for i, shared in zip(left, common):
            shared = shared.astype(np.int64)
            own = group[i]
            met = group[right[100 * shared >= overlap * (n[i] + n[right] - shared)]]
            for other in np.unique(met[joined[met] != joined[own]]):
                if joined[other] != joined[own]:
                    out.append((names[own], names[other]))
                    joined[joined == joined[other]] = joined[own]
    return pd.DataFrame(out, columns=["a", "b"])


def crowded_links(texts: DataFrame, banded: DataFrame, overlap: int) -> DataFrame:
    """Links (a, b) between the groups that meet in crowded bands, from comparing all their members there.

    ``banded`` has id, n_shingles, band and group. Members of the largest group of a band meet only those of others.
    """
    load = F.sum(F.col("n_shingles") + TEXT_SHINGLES)
    parts = banded.groupBy("band", "group").agg(F.count(F.lit(1)).alias("n"), load.alias("load"))
    mixed = parts.groupBy("band").agg(
        F.sum("n").alias("classes"), F.count(F.lit(1)).alias("groups"), F.max_by("group", F.struct("load", "group")).alias("main"),
        F.ceil(F.max("load") / BLOCK_SHINGLES).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("blocks"),
    ).where((F.col("classes") > NEIGHBOURS + 1) & (F.col("groups") > 1))
    in_main, salt = F.col("group") == F.col("main"), F.xxhash64("id")
    block = F.when(in_main, F.col("blocks") + F.pmod(salt, "main_blocks")).otherwise(F.pmod(salt, "blocks"))
    met = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1 + F.when(in_main, 0).otherwise(F.col("main_blocks")))
    dealt = banded.join(mixed, "band").select("id", "band", "group", block.alias("block"), F.explode(met).alias("with"))
    dealt = kept(dealt.select("id", "band", "group", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")), "block-pairs")
    kind = banded.schema["group"].dataType.simpleString()
    full = dealt.join(shingle_sets(texts, dealt.select("id")), "id")
    return full.groupBy("band", "one", "other").applyInPandas(lambda rows: _joining_links(rows, overlap), f"a {kind}, b {kind}").distinct()


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one task: each node with the smallest one it reaches there."""
    parent: dict = {}

    def root(x):
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch["node"], batch["up"]):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    found = [(x, r) for x in list(parent) if (r := root(x)) != x]
    yield pd.DataFrame(found, columns=["node", "up"])


def connected(links: DataFrame) -> DataFrame:
    """Each linked ``node`` but the smallest of its group, with that smallest one as ``up``.

    ``links`` has columns a and b. After union-find in each task, a node may have parents from
    several tasks; these are linked to the smallest, and every node moves up to its parent's parent.
    """
    kind = links.schema["a"].dataType.simpleString()
    up = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).where("node != up")
    while True:
        # A node has one parent a task at most, so its set of parents is small.
        forest = up.mapInPandas(_forest, f"node {kind}, up {kind}")
        parents = kept(forest.groupBy("node").agg(F.min("up").alias("up"), F.collect_set("up").alias("ups")), "parents")
        others = parents.select(F.explode("ups").alias("node"), "up", F.lit(True).alias("moved")).where("node != up")
        above = parents.select(F.col("node").alias("above"), F.col("up").alias("top"))
        raised = parents.join(above, F.col("up") == F.col("above"), "left").select(
            "node", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved"))
        up = kept(raised.unionByName(others), "raised")
        if up.where("moved").isEmpty():
            return up.select("node", "up")
        up = up.select("node", "up").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", overlap: int = OVERLAP) -> DataFrame:
    """Id, ``n_shingles``, ``component_id`` and ``kept`` of each row of ``docs``.

    Texts are linked if they share ``overlap`` percent of their shingles. The component is the smallest id that links reach. Null texts and texts without words are linked with
    nothing. Ids are taken to be unique; rows that repeat one share their links.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = kept(texts.mapInPandas(_signed, f"id {kind}, n_shingles long, whole long, bands array<long>, sketch binary"), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = kept(filled.groupBy("whole", "n_shingles").agg(F.min("id").alias("first")), "equal-sets")

    # One document of each class goes on; its bands that no other class has are left out before the shuffle.
    heads = kept(filled.join(classes.select(F.col("first").alias("id")), "id", "left_semi").drop("whole"), "class-heads")
    banded = heads.select("id", "n_shingles", "sketch", F.explode("bands").alias("band"))
    shared_bits = kept(bits_of(banded, "band", repeated=True), "shared-bands")
    shared = with_hit(banded, "band", shared_bits, "hit").where("hit").drop("hit")
    groups = connected(confirmed_links(texts, kept(similar_pairs(shared, overlap), "similar-pairs"), overlap))

    grouped = shared.join(groups.withColumnRenamed("node", "id"), "id", "left")
    joining = kept(crowded_links(texts, grouped.select("id", "n_shingles", "band", F.coalesce("up", "id").alias("group")), overlap), "joining-links")
    if not joining.isEmpty():
        groups = connected(groups.toDF("a", "b").unionByName(joining))

    component: Column = F.coalesce("up", "first", "id")
    return (signed.select("id", "n_shingles", "whole").join(classes, ["whole", "n_shingles"], "left")
            .join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates(read(spark, data_dir, "documents"))
