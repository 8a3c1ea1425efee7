"""Fill-in-middle training texts, cut and rearranged as piece tables.

A document is a list of pieces: ranges of buffers that never change, one with its bytes and one with
the markers. Two cuts split it into prefix, middle and suffix, and an arrangement is a
permutation of these and the markers. Nothing is copied until the text is written out; digests
read the pieces one after the other. The inverse permutation restores the document.

With ``psm`` the model reads prefix and suffix before it writes the middle; ``spm`` has
the suffix first. A text that is empty or holds a marker itself stays plain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import free_name, read

#: What stands before each part in a rearranged text.
MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: The order of the parts in each form.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
#: The order of the parts in the document.
PARTS = ("prefix", "middle", "suffix")
#: Percent of the texts that are rearranged, and percent of these that get the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class Piece(NamedTuple):
    """The bytes ``[start, end)`` of a buffer."""

    buffer: memoryview
    start: int
    end: int

    def bytes(self) -> memoryview:
        return self.buffer[self.start:self.end]

    def split(self, *places: int) -> list[Piece]:
        """This piece, cut at the given places of its buffer."""
        edges = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]


_MARKS = memoryview(b"".join(MARKERS.values()))
_MARK = {name: Piece(_MARKS, (at := bytes(_MARKS).index(mark)), at + len(mark)) for name, mark in MARKERS.items()}


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of the pieces in their order, in lowercase hex."""
    sha = hashlib.sha256()
    for piece in pieces:
        sha.update(piece.bytes())
    return sha.hexdigest()


def written(pieces: Iterable[Piece]) -> bytes:
    """The pieces as one text."""
    return b"".join(piece.bytes() for piece in pieces)


def units(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each unit that cuts keep whole starts, and each character. A run of A-Z and a-z is one unit, any other character too."""
    data = np.frombuffer(text, np.uint8)
    letter, first = _LETTER[data], (data & 0xC0) != 0x80
    inside = letter & np.r_[False, letter[:-1]][:len(data)]
    return np.flatnonzero(first & ~inside), np.flatnonzero(first)


def arranged(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix as ``form`` orders them, each after its marker."""
    return [piece for name in ORDERS[form] for piece in (_MARK[name], parts[PARTS.index(name)])]


def restored_pieces(output: bytes, form: str) -> list[Piece]:
    """The document in a rearranged text: its parts between the markers, put back in their order."""
    whole = Piece(memoryview(output), 0, len(output))
    if form not in ORDERS:
        return [whole]
    order = ORDERS[form]
    starts = [output.index(MARKERS[name]) for name in order]
    found = whole.split(*starts)[1:]
    return [found[order.index(name)]._replace(start=found[order.index(name)].start + len(MARKERS[name])) for name in PARTS]


def _cut(text: bytes, draws: Sequence[int], rearranged: int, suffix_first: int) -> dict:
    starts, characters = units(text)
    out = {"n": len(starts), "form": "plain", "prefix_chars": None, "middle_chars": None}
    whole = Piece(memoryview(text), 0, len(text))
    if not text or draws[2] % 100 >= rearranged or any(mark in text for mark in MARKERS.values()):
        pieces = [whole]
    else:
        edges = np.r_[starts, len(text)]
        cuts = sorted(int(edges[draw % (len(starts) + 1)]) for draw in draws[:2])
        out["form"] = "spm" if draws[3] % 100 < suffix_first else "psm"
        out["prefix_chars"], upto = (int(x) for x in np.searchsorted(characters, cuts))
        out["middle_chars"] = upto - out["prefix_chars"]
        pieces = arranged(whole.split(*cuts), out["form"])
    return out | {"output": written(pieces), "output_sha256": digest(pieces)}


def with_middle_last(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, rearranged: int = REARRANGED,
                     suffix_first: int = SUFFIX_FIRST, name: str = "filled") -> DataFrame:
    """``docs`` with a struct of the training text and how it was made.

    Its fields are ``n`` (units in the document), ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars`` and
    ``middle_chars`` (null if plain), ``output`` and ``output_sha256``. Cuts and form follow from seed and id
    alone, so a rerun gives the same texts and repeated ids are cut at the same draws; a null id counts as an empty one and
    a null text as an empty text. The struct replaces a column of the same ``name``.
    """
    def cut(texts: pd.Series, drawn: pd.Series) -> pd.DataFrame:
        rows = [_cut(t or b"", [int(d[i:i + 8], 16) for i in range(0, 32, 8)], rearranged, suffix_first) for t, d in zip(texts, drawn)]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    made = F.pandas_udf(cut, "n long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string")(
        F.col(text_col).cast("binary"), drawn)
    return docs.withColumn(name, made).withColumn(name, F.col(name).withField("output", F.col(name)["output"].cast("string")))


def restored(output: Column, form: Column) -> Column:
    """The document that a training text was made from."""
    def put_back(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([written(restored_pieces(o or b"", f)) for o, f in zip(outputs, forms)], dtype=object)

    return F.pandas_udf(put_back, "binary")(output.cast("binary"), form).cast("string")


def middle_last_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut, with digests of its training text and of the document restored from that."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    made = with_middle_last(docs, name=(name := free_name(docs.columns, "filled"))).select("doc_id", f"{name}.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
