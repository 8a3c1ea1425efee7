"""Packing of documents into training sequences, next to documents about the same things.

Documents are encoded once, then stored anew so that those with similar words lie together, wherever they
were before. Each partition is a shard with its own BM25 index over token ids, a bounded
block of documents at a time; how rare a token is comes from the whole corpus. A sequence starts with a document and takes the unused documents that the index returns for
it, best first. The one that no longer fits is cut, and its rest starts the next
sequence. What is left at the end of a shard is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import coder
from tillroll.llm.tables import kept, read, stored

SEQUENCE = 2048
#: The id that ends each document.
END_ID = 1
#: Documents that are indexed together.
BLOCK_DOCS = 1024
#: Numbers that a document's words are summed up in, to find where to store it.
SKETCH = 64
#: Each of them is a whole number up to this, so that sums over the corpus don't depend on their order.
UNIT = 1000
#: BM25's saturation of repeated terms and its correction for length.
K1, B = 1.2, 0.75


def distinct_terms(tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, token and count for each distinct token of each document."""
    keys = np.concatenate([t.astype(np.uint64) + np.uint64(i << 32) for i, t in enumerate(tokens)] or [np.zeros(0, np.uint64)])
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return (keys[first] >> np.uint64(32)).astype(np.int64), (keys[first] & np.uint64(0xFFFFFFFF)).astype(np.int64), np.diff(np.r_[first, len(keys)])


def weighted_terms(tokens: list[np.ndarray], rarity: np.ndarray, mean_length: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, token and BM25 weight for each distinct token that tells documents apart."""
    doc, term, count = distinct_terms(tokens)
    telling = rarity[term] > 0
    doc, term, count = doc[telling], term[telling], count[telling]
    length = np.array([len(t) for t in tokens])[doc]
    return doc, term, rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length / mean_length))


@lru_cache(maxsize=1)
def directions(vocabulary: int) -> np.ndarray:
    """A fixed random direction for each token."""
    return np.random.default_rng(0).integers(0, 2, (vocabulary, SKETCH), np.int8) * 2 - 1


def sketches(tokens: list[np.ndarray], rarity: np.ndarray, mean_length: float) -> np.ndarray:
    """For each document, the weighted sum of its tokens' directions, scaled to length ``UNIT``."""
    doc, term, weight = weighted_terms(tokens, rarity, mean_length)
    ends, table, weight = np.searchsorted(doc, np.arange(len(tokens) + 1)), directions(len(rarity)), weight.astype(np.float32)
    sums = np.array([weight[a:b] @ table[term[a:b]].astype(np.float32) for a, b in zip(ends, ends[1:])], np.float32).reshape(-1, SKETCH)
    return np.rint(sums * UNIT / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype("<i2")


class Index:
    """A BM25 inverted index over one block of documents."""

    def __init__(self, tokens: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        doc, term, weight = weighted_terms(tokens, rarity, mean_length)
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.from_ = np.searchsorted(term[order], np.arange(len(rarity) + 1))
        self.terms = np.split(term, np.searchsorted(doc, np.arange(1, len(tokens))))
        self.size = len(tokens)

    def scores(self, doc: int) -> np.ndarray:
        """The score of every document of the block for the terms of ``doc``."""
        start, end = self.from_[self.terms[doc]], self.from_[self.terms[doc] + 1]
        n = end - start
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self.docs[at], weights=self.weights[at], minlength=self.size)


def reading_order(index: Index, lengths: np.ndarray, room: int, size: int = SEQUENCE) -> Iterator[int]:
    """The documents of a block in the order in which sequences take them; ``room`` is what the open one has left."""
    unused = np.ones(index.size, bool)
    seed = 0
    while unused.any():
        seed = seed if unused[seed] else int(np.argmax(unused))
        found = [seed]
        unused[seed] = False
        room -= lengths[seed]
        if room > 0 and unused.any():
            scores = np.where(unused, index.scores(seed), -1.0)
            for near in np.argsort(-scores, kind="stable")[:unused.sum()]:
                found.append(int(near))
                unused[near] = False
                room -= lengths[near]
                if room <= 0:
                    break
        yield from found
        # The last one runs on into the next sequence, so its neighbours come next.
        room %= size
        if room and unused.any():
            seed = int(np.argmax(np.where(unused, index.scores(found[-1]), -1.0)))


def cut(length: int, room: int, size: int = SEQUENCE) -> list[int]:
    """Lengths of a document's pieces when ``room`` is left in the open sequence."""
    out = []
    while length:
        out.append(min(length, room))
        length -= out[-1]
        room = size if out[-1] == room else room - out[-1]
    return out


def _power_cuts(pieces: list[list], used: int) -> Iterator[list]:
    """The pieces of an unfilled sequence dealt to sequences whose lengths are powers of two."""
    number, left, offset = 0, 1 << (used.bit_length() - 1), 0
    for doc, start, length in pieces:
        while length:
            taken = min(length, left)
            yield [doc, start, taken, number, offset]
            start, length, left, offset, used = start + taken, length - taken, left - taken, offset + taken, used - taken
            if not left and used:
                number, left, offset = number + 1, 1 << (used.bit_length() - 1), 0


def similar_together(encoded: DataFrame, kind: str, rarity: np.ndarray, mean_length: float, release: Callable[[], object]) -> DataFrame:
    """The rows of ``encoded`` (id, tokens), ordered and partitioned so that documents with similar words lie together.

    Documents are halved by the direction in which the whole corpus varies most, the halves by the next one,
    and so on. So the order gets as fine as the corpus is large. ``release`` is called once ``encoded`` is read for good.
    """
    def sketched(batch: pd.Series) -> pd.Series:
        out = []
        for a in range(0, len(batch), BLOCK_DOCS):
            out += [s.tobytes() for s in sketches([np.frombuffer(t, kind) for t in batch.iloc[a:a + BLOCK_DOCS]], rarity, mean_length)]
        return pd.Series(out, dtype=object)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((SKETCH + 1, SKETCH + 1), np.int64)
        for batch in batches:
            # Products of whole numbers this small are exact as floating point.
            rows = np.frombuffer(b"".join(batch["sketch"]), "<i2").reshape(-1, SKETCH).astype(np.float64)
            rows = np.c_[rows, np.ones(len(rows))]
            total += (rows.T @ rows).astype(np.int64)
        yield pd.DataFrame({"at": np.arange(total.size), "n": total.ravel()})

    known = kept(encoded.withColumn("sketch", F.pandas_udf(sketched, "binary")("tokens")), "sketches")
    release()
    # One row per pair of dimensions, whatever the size of the corpus.
    sums = known.select("sketch").mapInPandas(moments, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    total = sums.set_index("at")["n"].reindex(range((SKETCH + 1) ** 2), fill_value=0).to_numpy(np.float64).reshape(SKETCH + 1, -1)
    mean, docs = total[-1, :-1] / max(total[-1, -1], 1), max(total[-1, -1], 1)
    # The last directions, with the least variance, don't fit into a positive number of 64 bits.
    axes = np.linalg.eigh(total[:-1, :-1] / docs - np.outer(mean, mean))[1][:, :1:-1]
    bits = 1 << np.arange(axes.shape[1], dtype=np.int64)[::-1]

    def place(batch: pd.Series) -> pd.Series:
        rows = np.frombuffer(b"".join(batch), "<i2").reshape(-1, SKETCH)
        return pd.Series(((rows - mean) @ axes > 0) @ bits)

    placed = known.select("id", "tokens", F.pandas_udf(place, "long")("sketch").alias("place"))
    # The id parts large groups of equal documents.
    return placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id", "tokens").select("id", "tokens")


def pack(encoded: DataFrame, kind: str, vocabulary: int, size: int = SEQUENCE, release: Callable[[], object] = lambda: None) -> DataFrame:
    """Pieces of the documents in ``encoded`` (id, tokens): each token lies in one piece of one sequence.

    ``release`` is called when ``encoded`` is no longer needed.
    """
    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, docs, total = np.zeros(vocabulary, np.int64), 0, 0
        for batch in batches:
            for a in range(0, len(batch), BLOCK_DOCS):
                tokens = [np.frombuffer(t, kind) for t in batch["tokens"].iloc[a:a + BLOCK_DOCS]]
                seen += np.bincount(distinct_terms(tokens)[1], minlength=vocabulary)
                docs, total = docs + len(tokens), total + sum(map(len, tokens))
        yield pd.DataFrame({"term": np.r_[np.arange(vocabulary), -1, -2], "n": np.r_[seen, docs, total]})

    # One row per vocabulary entry, whatever the size of the corpus.
    counts = encoded.select("tokens").mapInPandas(frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = counts.set_index("term")["n"].reindex([*range(vocabulary), -1, -2], fill_value=0).to_numpy(np.float64)
    seen, docs, total = counts[:-2], counts[-2], counts[-1]
    # Terms in more than half of all documents say nothing about one and get no weight.
    rarity = np.maximum(np.log((docs - seen + 0.5) / (seen + 0.5)), 0)
    mean_length = max(total / max(docs, 1), 1)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence, used, waiting = TaskContext.get().partitionId() << 36, 0, []
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

        def row(doc: tuple, start: int, length: int, sequence: int, offset: int) -> tuple:
            ids = doc[1][start:start + length].astype("<u4")
            return doc[0], start, length, zlib.crc32(ids.tobytes()), len(doc[1]), sequence, offset

        for batch in batches:
            rows = []
            for a in range(0, len(batch), BLOCK_DOCS):
                part = batch.iloc[a:a + BLOCK_DOCS]
                tokens = [np.frombuffer(t, kind) for t in part["tokens"]]
                lengths, ids = np.array([len(t) for t in tokens]), part["id"].tolist()
                for i in reading_order(Index(tokens, rarity, mean_length), lengths, size - used, size):
                    start = 0
                    for length in cut(len(tokens[i]), size - used, size):
                        # Pieces wait until their sequence is full, as the last one of a shard is cut anew.
                        waiting.append([(ids[i], tokens[i]), start, length])
                        start, used = start + length, used + length
                        if used == size:
                            offset = 0
                            for piece in waiting:
                                rows.append(row(*piece, sequence, offset))
                                offset += piece[2]
                            sequence, used, waiting = sequence + 1, 0, []
            yield pd.DataFrame(rows, columns=names)
        if waiting:
            yield pd.DataFrame([row(d, s, n, sequence + k, o) for d, s, n, k, o in _power_cuts(waiting, used)], columns=names)

    # As text, ids pass through pandas unchanged, null ones too.
    id_type = encoded.schema["id"].dataType
    near = similar_together(encoded, kind, rarity, mean_length, release).withColumn("id", F.col("id").cast("string"))
    pieces = near.mapInPandas(packed, "id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumn("id", F.col("id").cast(id_type))


def pack_documents(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                   size: int = SEQUENCE) -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``size`` tokens.

    ``vocabulary_file`` must be readable under the same path on every machine. Null and empty texts have
    only the end id. Repeated rows are packed as often as they occur.
    """
    bpe = coder(vocabulary_file)
    kind, end = bpe.kind.str, np.array([END_ID], bpe.kind).tobytes()

    def encoded(texts: pd.Series) -> pd.Series:
        encode = coder(vocabulary_file).encode
        return pd.Series([encode(t) + end for t in texts], dtype=object)

    tokens = docs.select(F.col(id_col).alias("id"), F.pandas_udf(encoded, "binary")(F.col(text_col)).alias("tokens"))
    encoded_docs, release = stored(tokens, "tokens")
    return pack(encoded_docs, kind, bpe.size, size, release).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read(spark, data_dir, "documents"), vocabulary_file)
