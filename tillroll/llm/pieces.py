"""Encoding and decoding with SentencePiece vocabularies, by one pass of an Aho-Corasick automaton.

The automaton holds all pieces. At each place of a word its output links give the pieces that
end there, and the best way to reach the place is kept:

* For a unigram vocabulary that is the highest sum of scores, as in Viterbi's algorithm.
* A BPE vocabulary has no such sum: its scores only order the merges. There, a piece
  may follow the last piece before it if merging the two alone would leave them as they are. Exactly one
  piece per place passes, and the result is what merging the whole word gives.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read

BLANK = "▁"
CACHE_WORDS = 400_000

_CHUNKS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceCoder:
    """Encoder and decoder of one model file whose normaliser leaves texts as they are."""

    def __init__(self, path: str, merges: bool = True):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        self.merges, self.unknown = merges, model.unk_id()
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.pieces = {names[i]: i for i in range(size)
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.scores = [model.get_score(i) for i in range(size)]
        self.skipped = min(self.scores) - 10
        self.names, self.words, self.pairs = names, _Words(self), {}
        self.lengths = list(map(len, names))
        self.joined = {name[k:k + 2] for name in self.pieces for k in range(len(name) - 1)}
        self.bytes = [names[i].replace(BLANK, " ").encode() for i in range(size)]
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.bytes = [b"" if model.is_control(i) else b for i, b in enumerate(self.bytes)]
        self.automaton = ahocorasick.Automaton()
        for name, i in self.pieces.items():
            # Some pieces of a BPE vocabulary never come out of merging, not even from their own text.
            if not merges or len(self.merged(name)) == 1:
                self.automaton.add_word(name, (i, len(name)))
        self.automaton.make_automaton()

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by repeated merging of the best neighbours, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[i], k) for k in range(len(parts) - 1) if (i := self.pieces.get(parts[k] + parts[k + 1])) is not None]
            if not found:
                break
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces apart."""
        pair = before * len(self.names) + piece
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= 4 * CACHE_WORDS:
                self.pairs.clear()
            a, b = self.names[before], self.names[piece]
            known = self.pairs[pair] = self.merged(a + b) == [a, b]
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of text within which pieces may join: a run of blanks and what follows it."""
        if self.merges:
            return self._merged_word(word)
        n = len(word)
        best, last, reached = [0.0] + [-np.inf] * n, [(-1, 0)] + [None] * n, 0
        for end, (piece, length) in self.automaton.iter(word):
            self._skip(best, last, reached + 1, end + 1)
            reached, end, start = end, end + 1, end + 1 - length
            if (score := best[start] + self.scores[piece]) > best[end]:
                best[end], last[end] = score, (piece, start)
        self._skip(best, last, reached + 1, n + 1)
        out, at = [], n
        while at:
            piece, start = last[at]
            out.append([piece] if piece >= 0 else self._bytes_of(word[start:at]))
            at = start
        return [i for part in reversed(out) for i in part]

    def _merged_word(self, word: str) -> list[int]:
        # For each place, the piece that ends there: -1 where a character has none.
        last, pairs, many = [-1] * (len(word) + 1), self.pairs, len(self.names)
        for end, (piece, length) in self.automaton.iter(word):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                if before < 0:
                    last[end + 1] = piece
                else:
                    fits = pairs.get(before * many + piece)
                    if fits or fits is None and self.may_follow(before, piece):
                        last[end + 1] = piece
        out, at, lengths = [], len(word), self.lengths
        while at:
            piece = last[at]
            if piece >= 0:
                out.append(piece)
                at -= lengths[piece]
            else:
                out += reversed(self._bytes_of(word[at - 1]))
                at -= 1
        out.reverse()
        return out

    def _skip(self, best: list[float], last: list, start: int, end: int) -> None:
        """Step over the characters before ``start`` to ``end`` where no piece ends."""
        for at in range(start, end):
            if last[at] is None:
                best[at], last[at] = best[at - 1] + self.skipped, (-1, at - 1)

    def _bytes_of(self, text: str) -> list[int]:
        return [self.byte_ids.get(b, self.unknown) for b in text.encode("utf-8", "surrogatepass")]

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers; none for a null or empty one."""
        if not isinstance(text, str) or not text:
            return b""
        text = BLANK + text.replace(" ", BLANK)
        # No piece goes on after a blank that follows a word, so words can be remembered.
        chunks = _CHUNKS.findall(text) if BLANK * 2 in text else [BLANK + w for w in text[1:].split(BLANK)]
        return b"".join(map(self.words.__getitem__, chunks))

    def remember(self, chunk: str) -> bytes:
        """Ids of a chunk, split where no piece joins the characters, so that its parts are remembered too."""
        joins = list(map(self.joined.__contains__, map(add, chunk, chunk[1:])))
        if False in joins:
            cuts = [k for k, joined in enumerate(joins, 1) if not joined]
            return b"".join([self.words[chunk[a:b]] for a, b in zip([0, *cuts], [*cuts, len(chunk)])])
        return array("I", self.encode_word(chunk)).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text that ``encode`` got."""
        whole = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return whole.decode("utf-8", "replace")[1:]


class _Words(dict):
    """Ids of chunks, worked out when first asked for."""

    def __init__(self, coder: PieceCoder):
        super().__init__()
        self.coder = coder

    def __missing__(self, chunk: str) -> bytes:
        found = self.coder.remember(chunk)
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[chunk] = found
        return found


@lru_cache(maxsize=2)
def piece_coder(path: str, merges: bool = True) -> PieceCoder:
    """The coder of a model file, loaded once per worker process."""
    return PieceCoder(path, merges)


def encode_texts(docs: DataFrame, model_file: str, merges: bool = True, text_col: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text as little-endian 32-bit integers; ``merges`` for BPE vocabularies."""
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([piece_coder(model_file, merges).encode(t) for t in texts], dtype=object)

    return docs.withColumn(name, F.pandas_udf(encoded, "binary")(F.col(text_col)))


def decode_ids(docs: DataFrame, model_file: str, ids_col: str = "ids", name: str = "text") -> DataFrame:
    """``docs`` with the text of each array of ids."""
    def decoded(ids: pd.Series) -> pd.Series:
        return pd.Series([piece_coder(model_file).decode(i or b"") for i in ids], dtype=object)

    return docs.withColumn(name, F.pandas_udf(decoded, "string")(F.col(ids_col)))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Each document's number of pieces, a checksum of their ids, and whether decoding gives the text back."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = decode_ids(encode_texts(docs, model_file), model_file, name="decoded")
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                       (F.col("decoded") == F.col("text")).alias("round_trip"))
