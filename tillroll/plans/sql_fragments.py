"""DuckDB expressions for the column rules, used to state the reference SQL
that the tests compare the Spark jobs with. Each function returns SQL text
for one column expression."""

from __future__ import annotations

# Python's whitespace set and the crawled-text blanks, as RE2 classes.
WS = (r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
      r"\x{202F}\x{205F}\x{3000}]")
DIRTY = (r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
         r"\x{202F}\x{205F}\x{3000}\x00-\x1F\x7F\x{FEFF}\x{FFFD}]")
DAY_FIRST_SHAPE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}"
PLAIN_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def key(x: str) -> str:
    """Lower case, whitespace runs collapsed, trimmed."""
    return f"trim(regexp_replace(lower({x}), '{WS}+', ' ', 'g'), ' ')"


def py_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def text(x: str) -> str:
    return f"trim(regexp_replace(coalesce({x}, ''), '{DIRTY}+', ' ', 'g'), ' ')"


def label(x: str) -> str:
    kept = f"trim(regexp_replace(regexp_replace(lower({text(x)}), '[^\\p{{L}}\\p{{N}}_ \\-./&+]', '', 'g'), ' +', ' ', 'g'), ' -./')"
    return f"(CASE WHEN regexp_matches({kept}, '\\p{{L}}') THEN substring({kept}, 1, 80) ELSE 'unknown' END)"


def day_first(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{DAY_FIRST_SHAPE}') THEN try_strptime({x}, '%d/%m/%Y %H:%M') END)"


def parse_float(x: str, default: str) -> str:
    t = f"trim({x}, ' ')"
    return f"coalesce(CASE WHEN regexp_full_match({t}, '{PLAIN_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END, {default})"
