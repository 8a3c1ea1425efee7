"""Column expressions for the text rules shared by every job.

All rules are native Spark expressions (regexp_replace, translate, lower,
trim ...), so they stay inside whole-stage code generation and never call
Python per row.

* ``clean_text``  - crawled free text: odd spaces and control characters become
  blanks, whitespace runs collapse, ends are trimmed.
* ``label``       - a shop or brand label: lower-cased clean text restricted to
  word characters and ``-./&+``, ``unknown`` when no letter is left.
* ``item_key``    - the product key used for baskets and the catalog: lower case,
  whitespace collapsed, trimmed; accents stay.
* ``fold``        - accent-insensitive text for keyword rules: lower case, trim,
  combining accents removed (``đ`` stays), whitespace collapsed.
* ``parse_whole`` - a non-negative whole number read from price-like text.
* ``parse_day_first`` - ``d/M/yyyy H:m`` receipt times; impossible dates are null.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.split() treats as whitespace, as a Java regex class body.
PY_WHITESPACE = (
    r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Whitespace plus the characters crawled text replaces by a blank: ASCII
# controls, DEL, byte-order mark, no-break space and the replacement character.
DIRTY_SPACE = PY_WHITESPACE + r"\x00-\x1F\x7F\x{FEFF}\x{FFFD}"
# Characters a label keeps besides letters, digits, underscore and spaces.
LABEL_PUNCTUATION = r"\-./&+"
# Characters stripped from both ends of a label.
LABEL_END_STRIP = " -./"
# Phrase marking filler lines ("supplementary product") on receipts.
FILLER_PHRASE = "san pham bo sung"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once per row however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def computed(value: Column) -> Column:
    """``value`` as a column that later filters read; they would compute a plain one again. One per ``select``."""
    return F.explode(F.array(value))


def collapse_ws(c, charset: str = PY_WHITESPACE) -> Column:
    """Collapse runs of the given whitespace class to one space and trim."""
    return F.btrim(F.regexp_replace(_col(c), f"[{charset}]+", " "), F.lit(" "))


def clean_text(c, lower: bool = False, default: str = "") -> Column:
    """Crawled text with odd blanks removed; null or empty gives ``default``."""
    text = collapse_ws(F.coalesce(_col(c), F.lit("")), DIRTY_SPACE)
    if lower:
        text = F.lower(text)
    if default:
        text = once(text, lambda t: F.when(t == "", F.lit(default)).otherwise(t))
    return text


def label(c, default: str = "unknown", max_len: int = 80) -> Column:
    """Shop or brand label (``P/S`` -> ``p/s``, ``-Omo.`` -> ``omo``, ``333`` -> ``unknown``)."""
    text = clean_text(c, lower=True)
    kept = F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}_ {LABEL_PUNCTUATION}]", "")
    kept = F.btrim(F.regexp_replace(kept, " +", " "), F.lit(LABEL_END_STRIP))
    return once(kept, lambda k: F.when(k.rlike(r"\p{L}"), F.substring(k, 1, max_len)).otherwise(F.lit(default)))


def item_key(c) -> Column:
    """Product key: lower case, whitespace runs collapsed, trimmed; null stays null."""
    return collapse_ws(F.lower(_col(c)))


def is_filler(key_col, phrase: str = FILLER_PHRASE) -> Column:
    """True for keys of filler lines; the test is on unaccented text only."""
    return _col(key_col).contains(phrase)


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Map every precomposed BMP character whose canonical decomposition is one
    base character plus combining marks to that base character.

    Built from ``unicodedata`` by rule; characters without a decomposition such
    as ``đ`` are absent and therefore stay as they are.
    """
    src, dst = [], []
    for cp in range(0xC0, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if unicodedata.category(x) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c) -> Column:
    """Remove combining accents; ``đ`` has no decomposition and stays."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(_col(c), src, dst), r"\p{Mn}+", "")


def fold(c) -> Column:
    """Accent-insensitive text for keyword rules; null gives empty text."""
    trimmed = F.btrim(F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))),
                                       f"^[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+$", ""), F.lit(" "))
    return F.regexp_replace(strip_accents(trimmed), f"[{PY_WHITESPACE}]+", " ")


def tokens(folded) -> Column:
    """Runs of ``[a-z0-9]`` in folded text."""
    return F.regexp_extract_all(_col(folded), F.lit("[a-z0-9]+"), 0)


PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_whole(c, default: int = 0, floor_zero: bool = True) -> Column:
    """Whole number from price-like text: plain decimal, truncated toward zero.

    ``12.7`` -> 12, ``25.000`` -> 25, ``1,000`` -> default, ``-5`` -> 0.
    """
    value = once(clean_text(c), lambda t: F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double").try_cast("long")))
    value = F.coalesce(value, F.lit(default).cast("long"))
    if floor_zero:
        value = F.greatest(value, F.lit(0).cast("long"))
    return value


def parse_float(c, default: float | None = None) -> Column:
    """Decimal number from trimmed text; anything else gives ``default``."""
    text = F.btrim(_col(c))
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(float(default)))


DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$"


def parse_day_first(c) -> Column:
    """``d/M/yyyy H:m`` text to a timestamp; malformed or impossible gives null."""
    text = _col(c)
    return F.when(text.rlike(DAY_FIRST_SHAPE), F.try_to_timestamp(text, F.lit("d/M/yyyy H:m")))


def split_list(c, sep: str = "|") -> Column:
    """Split a joined list on a literal separator."""
    return F.split(_col(c), "\\" + sep if sep in ".|$^*+?()[]{}\\" else sep)


def half_even(c, scale: int = 0) -> Column:
    """Round half to even (banker's rounding), as Python's ``round``."""
    return F.bround(_col(c), scale)

