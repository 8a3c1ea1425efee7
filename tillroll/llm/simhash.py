"""Near-duplicate groups from SimHash fingerprints, compared exactly in tiles.

A fingerprint has a bit for each bit position that is set in over half of a document's shingle
hashes. Documents are linked if their fingerprints differ in few bits (2). All such links
are found, not only likely ones:

1. Equal fingerprints go on as one.
2. A fingerprint is cut in sections, and those with the same population count in every section form a
   tile. Two fingerprints can't be closer than their counts, so a tile is compared only with
   those whose counts differ by no more than the radius. The others are never brought together.
3. Tiles are compared by exclusive-or and bit counts on whole arrays. A crowded tile is split in blocks, each
   in a task of its own; the rest streams past them.
4. A task returns only the links that it takes to join what is close, and these are connected to groups.

More sections make smaller tiles but send each fingerprint to more of them, so their
number follows from how many fingerprints there are. It changes the work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.near_dedup import connected
from tillroll.llm.tables import kept, read

SHINGLE_WORDS = 3
#: The seed of Spark's own XXH64 function.
SEED = 42
#: Bits that linked fingerprints differ in at most.
RADIUS = 2
BITS = 64
#: Fingerprints in one block of a tile.
BLOCK = 8192
#: Comparisons a fingerprint may take part in, on average, before more sections are made.
MEETINGS = 4000
#: Comparisons done at once, and hashes counted at once.
AT_ONCE = 1 << 20

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: bytes) -> int:
    """The SimHash of the 3-word shingles of a text, repeats included; 0 without words.

    Words stand between blanks and A-Z count as a-z. A text with fewer words is one shingle.
    """
    words = text.translate(_LOWER).split()
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words], dtype=np.int64) - 1
    starts = np.r_[0, ends + 1][:len(words)]
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    last = ends[-n:].tolist()
    set_bits = np.zeros(BITS, np.int64)
    for a in range(0, n, AT_ONCE // BITS):
        part = slice(a, a + AT_ONCE // BITS)
        hashes = np.array([xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts[part].tolist(), last[part])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0]) if n else 0


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or b"") for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(printed, "long")(text.cast("binary"))


@cache
def steps(sections: int, radius: int) -> np.ndarray:
    """The differences in population counts, section by section, that close fingerprints can have; of opposite ones, one."""
    near = [(0,) * sections]
    for _ in range(radius):
        near += [(*s[:i], s[i] + d, *s[i + 1:]) for s in near for i in range(sections) for d in (-1, 1)]
    return np.array(sorted(s for s in set(near) if s >= (0,) * sections), np.int64)


def met_share(sections: int, radius: int) -> float:
    """The share of random fingerprints whose population counts are within the radius."""
    width = BITS // sections
    chance = {d: comb(2 * width, width + d) / 4 ** width for d in range(-radius, radius + 1)}
    total = {0: 1.0}
    for _ in range(sections):
        so_far, total = total, dict.fromkeys(range(radius + 1), 0.0)
        for (used, p), (d, q) in product(so_far.items(), chance.items()):
            if used + abs(d) <= radius:
                total[used + abs(d)] += p * q
    return sum(total.values())


def sections_for(n: int, radius: int = RADIUS) -> int:
    """Sections that keep the comparisons of each of ``n`` fingerprints few."""
    return next((s for s in (1, 2, 4, 8) if n * met_share(s, radius) <= MEETINGS), 16)


def _seats(batches: Iterator[pd.DataFrame], sections: int, radius: int) -> Iterator[pd.DataFrame]:
    """Each fingerprint in its own tile, and as a guest in those tiles nearby that come later."""
    width = BITS // sections
    mask, near = np.uint64((1 << width) - 1 if width < BITS else 2**64 - 1), steps(sections, radius)
    weights = np.uint64(width + 1) ** np.arange(sections, dtype=np.uint64)
    for batch in batches:
        for a in range(0, len(batch), 1 << 14):
            prints = batch["print"].to_numpy()[a:a + (1 << 14)]
            counts = np.stack([np.bitwise_count(prints.view(np.uint64) >> np.uint64(i * width) & mask) for i in range(sections)], axis=1).astype(np.int64)
            for step in near:
                met = counts + step
                there = ((met >= 0) & (met <= width)).all(axis=1)
                yield pd.DataFrame({"tile": (met[there].astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64).view(np.int64),
                                    "guest": np.full(there.sum(), step.any()), "print": prints[there]})


def joining_links(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs between two arrays of fingerprints, no more than it takes to join all that are close.

    Equal fingerprints are one and the same, and not a pair.
    """
    joined, pairs = np.arange(len(right)), [(left[:0], right[:0])]
    rows = max(1, AT_ONCE // max(len(right), 1))
    for a in range(0, len(left), rows):
        apart = np.bitwise_count(left[a:a + rows, None] ^ right)
        near = (apart <= radius) & (apart > 0)
        for i in np.flatnonzero(near.any(axis=1)):
            met = np.flatnonzero(near[i])
            groups, first = np.unique(joined[met], return_index=True)
            if len(groups) > 1:
                joined[np.isin(joined, groups)] = groups[0]
            pairs.append((np.full(len(first), left[a + i]), right[met[first]]))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _compared(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links in each block of a tile. Its own fingerprints come first and are held; guests stream past them."""
    seat, own = None, np.zeros(0, np.uint64)
    for batch in batches:
        tile, block, guest = (batch[c].to_numpy() for c in ("tile", "block", "guest"))
        prints = batch["print"].to_numpy().view(np.uint64)
        edges = np.flatnonzero(np.r_[True, (np.diff(tile) != 0) | (np.diff(block) != 0), True])
        found = []
        for a, b in zip(edges, edges[1:]):
            if seat != (tile[a], block[a]):
                seat, own = (tile[a], block[a]), np.zeros(0, np.uint64)
            guests = a + np.searchsorted(guest[a:b], True)
            if a < guests:
                own = np.concatenate([own, prints[a:guests]])
                found.append(joining_links(prints[a:guests], own, radius))
            if guests < b and len(own):
                found.append(joining_links(prints[guests:b], own, radius))
        if found:
            one, other = (np.concatenate(side).view(np.int64) for side in zip(*found))
            yield pd.DataFrame({"a": one, "b": other})


def close_pairs(prints: DataFrame, sections: int, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Pairs (a, b) that join all distinct fingerprints of the column ``print`` that are close."""
    seats = prints.mapInPandas(lambda batches: _seats(batches, sections, radius), "tile long, guest boolean, print long")
    # Only tiles that are split are listed, so the list is short.
    crowded = kept(seats.where("not guest").groupBy("tile").count().where(F.col("count") > block)
                   .select("tile", F.ceil(F.col("count") / block).alias("blocks")), "crowded-tiles")
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("print"), blocks)
    # A guest meets every block, and a fingerprint of the tile its own block and those before it.
    placed = seats.join(crowded, "tile", "left").select(
        "tile", "guest", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("guest"), blocks - 1).otherwise(own))).alias("block"))
    placed = placed.select("tile", "block", (F.col("guest") | (F.col("own") != F.col("block"))).alias("guest"), "print")
    return (placed.repartition("tile", "block").sortWithinPartitions("tile", "block", "guest")
            .mapInPandas(lambda batches: _compared(batches, radius), "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = RADIUS) -> DataFrame:
    """Id, ``fingerprint`` in hex and ``component_id`` of each row of ``docs``.

    The component is the smallest id that links reach. Null texts and texts without words have the fingerprint zero and
    are linked like any other. Rows without an id are linked too, but name no component unless
    they have it for themselves; it is null then.
    """
    signed = kept(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col)).alias("print")), "fingerprints")
    prints = kept(signed.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    links = kept(close_pairs(prints.select("print"), sections_for(prints.count(), radius), radius), "close-fingerprints")
    grouped = prints.join(connected(links).withColumnRenamed("node", "print"), "print", "left").withColumn("up", F.coalesce("up", "print"))
    smallest = grouped.groupBy("up").agg(F.min("first").alias("component_id"))
    # Stored, so that Spark can split the join where very many documents have one fingerprint.
    components = kept(grouped.join(smallest, "up").select("print", "component_id"), "components")
    return signed.join(components, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of similar documents."""
    return similar_documents(read(spark, data_dir, "documents"))
