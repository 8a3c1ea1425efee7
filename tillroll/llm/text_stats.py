"""Counts over whole texts that quality rules and classifiers look at.

A batch of texts is laid end to end and counted with array operations, so the cost
goes with the bytes and not with the number of texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.llm.bytehash import RangeHasher, encoded_groups, mix

#: Characters that prose seldom has.
SYMBOLS = b"#*$%&|<>"
#: Words in a window that counts as repeated when the text has it again.
WINDOW = 5

#: What is counted for each text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_capitals", "n_digits", "n_exclamations", "n_stops")


def _table(members: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(members)] = True
    return out


_BLANK = _table(b" \t\n\v\f\r")
_SYMBOL = _table(SYMBOLS)
_CAPITAL = _table(bytes(range(ord("A"), ord("Z") + 1)))
_DIGIT = _table(b"0123456789")


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that are not blanks."""
    edges = np.flatnonzero(np.diff(np.r_[True, _BLANK[data], True]))
    return edges[::2], edges[1::2]


def _again(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys stand earlier in the array, and which stand anywhere else in it."""
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    earlier, elsewhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    elsewhere[order[:-1]] = same
    return earlier, elsewhere | earlier


def _count_group(blobs: Sequence[bytes]) -> np.ndarray:
    n = len(blobs)
    data = np.frombuffer(b"\n".join([*blobs, b""]), np.uint8)
    ends = np.cumsum([len(b) + 1 for b in blobs])
    hasher = RangeHasher(data)

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.searchsorted(places, ends)])

    start, end = word_bounds(data)
    of = np.searchsorted(ends, start, side="right")
    words = hasher.ranges(start, end)
    inner = np.cumsum(np.r_[0, (data & 0xC0) != 0x80], dtype=np.int64)  # continuation bytes belong to the character before
    letters = np.bincount(of, weights=inner[end] - inner[start], minlength=n)
    salt = mix(of.astype(np.uint64) + np.uint64(1))
    distinct = ~_again(words ^ salt)[0]

    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW:
        m = len(words) - WINDOW + 1
        keys = salt[:m].copy()
        for i in range(WINDOW):
            keys = mix(keys + words[i:i + m])
        at = np.flatnonzero(of[:m] == of[WINDOW - 1:])
        at = at[_again(keys[at])[1]]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + WINDOW, -1)
    repeated = np.cumsum(covered)[:-1] > 0

    breaks = np.flatnonzero(data == ord("\n"))
    line_start = np.r_[0, breaks[:-1] + 1]
    filled = np.searchsorted(start, breaks) > np.searchsorted(start, line_start)
    line_start, breaks = line_start[filled], breaks[filled]
    line_of = np.searchsorted(ends, line_start, side="right")
    line_again = _again(hasher.ranges(line_start, breaks) ^ mix(line_of.astype(np.uint64) + np.uint64(1)))[0]

    def bins(which: np.ndarray, keep: np.ndarray) -> np.ndarray:
        return np.bincount(which[keep], minlength=n)

    kinds = [per_text(np.flatnonzero(t[data])) for t in (_CAPITAL, _DIGIT, _table(b"!?"), _table(b"."))]
    return np.stack([np.bincount(of, minlength=n), letters, per_text(np.flatnonzero(_SYMBOL[data])), np.bincount(line_of, minlength=n),
                     bins(line_of, line_again), bins(of, repeated), bins(of, distinct), *kinds], axis=1).astype(np.int64)


def count_texts(texts: Sequence[str | None]) -> pd.DataFrame:
    """One row of ``COUNTS`` per text; a null text counts as empty."""
    found = [_count_group(blobs) for _, blobs in encoded_groups(texts)]
    return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, len(COUNTS)), np.int64), columns=list(COUNTS))


def counts(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text column."""
    def counted(texts: pd.Series) -> pd.DataFrame:
        return count_texts(texts)

    return F.pandas_udf(counted, ", ".join(f"{c} long" for c in COUNTS))(text)


#: Shares and sizes that do not depend on a text's language, from its counts.
FEATURES = {
    "log_words": "ln(1 + n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(n_words, 1)",
    "stops": "n_stops / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "line_words": "ln(1 + n_words / greatest(n_lines, 1))",
}


def features(counted: pd.DataFrame) -> np.ndarray:
    """``FEATURES`` as a matrix, for code that works on batches."""
    c = {k: counted[k].to_numpy(np.float64) for k in COUNTS}
    words, letters, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / letters, c["n_capitals"] / letters,
        c["n_digits"] / letters, c["n_exclamations"] / words, c["n_stops"] / words, c["n_repeat_words"] / words,
        c["n_distinct_words"] / words, c["n_dup_lines"] / lines, np.log1p(c["n_words"] / lines)], axis=1)
