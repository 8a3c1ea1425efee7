"""URL filtering by regular expressions that an index of literal tokens picks.

A rule can match only URLs that hold all of its literal tokens. Each rule is filed under
the one of them that the URLs hold least often. A URL's tokens fetch the rules filed under them,
and only those run their expression. So a list of many thousand rules costs a few
expressions per URL.

Site rules such as ``example.com/en/`` name a host, with its subdomains, and the start of a
path; the longest that fits decides. Where none fits, pattern rules decide: one that
matches blocks the URL, otherwise it is allowed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillroll.llm.tables import read

TOKEN = "[a-z0-9]+"

#: Site rules: verdict by host and start of path.
SITES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

#: Words that mark advertising, gambling and pill shops when a host has them between dots or hyphens.
UNWANTED_HOST_WORDS = ["ads", "adserver", "banner", "bets", "betting", "casino", "clickbait", "doubleclick", "jackpot",
                       "lottery", "malware", "payday", "phishing", "pills", "poker", "porn", "slots", "spam", "track",
                       "tracker", "viagra", "warez", "xxx"]


@dataclass(frozen=True)
class Rule:
    """A regular expression over ``host + path`` and the whole tokens any match holds."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    site: bool


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start as given."""
    host, slash, path = site.partition("/")
    # The last token of a path may go on in the URL, unless something ends it.
    whole = re.findall(TOKEN, host.lower()) + re.findall(f"{TOKEN}(?=[^A-Za-z0-9])", path)
    return Rule(site, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole), verdict, True)


def host_word_rule(word: str) -> Rule:
    """A rule that blocks hosts with ``word`` between dots or hyphens."""
    return Rule(word, rf"(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", (word,), "block", False)


def default_rules() -> list[Rule]:
    return [*(site_rule(s, v) for s, v in SITES.items()), *map(host_word_rule, UNWANTED_HOST_WORDS)]


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path


def rule_index(rules: Iterable[Rule], seen: Mapping[str, int]) -> dict[str, list[Rule]]:
    """The rules by the token that the fewest URLs hold; rules without tokens under ``''``."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge(host: str, path: str, index: Mapping[str, Sequence[tuple[re.Pattern, Rule]]]) -> tuple[str | None, str, str | None]:
    """The site rule that decides, the verdict, and else the pattern rule that blocks."""
    where, site, blocked = host + path, None, None
    for token in {"", *re.findall(TOKEN, where.lower())}:
        for pattern, rule in index.get(token, ()):
            if rule.site and site and len(rule.name) <= len(site.name) or not pattern.match(where):
                continue
            if rule.site:
                site = rule
            elif blocked is None or rule.name < blocked:
                blocked = rule.name
    if site:
        return site.name, site.verdict, None
    return None, "block" if blocked else "allow", blocked


def token_counts(pages: DataFrame, url_col: str, tokens: Iterable[str]) -> dict[str, int]:
    """How many URLs hold each of the rules' tokens. The result has no more rows than ``tokens``."""
    wanted = F.array(*[F.lit(t) for t in sorted(set(tokens))])
    held = F.array_intersect(F.regexp_extract_all(F.lower(F.coalesce(url_col, F.lit(""))), F.lit(TOKEN), 0), wanted)
    return {r["token"]: r["count"] for r in pages.select(F.explode(held).alias("token")).groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[Rule] | None = None) -> DataFrame:
    """Id, host, path, deciding site rule, verdict and blocking pattern of each row of ``pages``.

    A null URL, or one without ``://``, has an empty host and path, which no site rule fits.
    Repeated rows are judged alike, each for itself.
    """
    rules = default_rules() if rules is None else list(rules)
    index = rule_index(rules, token_counts(pages, url_col, [t for r in rules for t in r.tokens]) if rules else {})

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = {t: [(re.compile(r.pattern), r) for r in found] for t, found in index.items()}
        for batch in batches:
            parts = [split_url(u if isinstance(u, str) else None) for u in batch["url"]]
            out = pd.DataFrame([(*p, *judge(*p, ready)) for p in parts], columns=["host", "path", "rule", "verdict", "pattern"],
                               dtype=object)
            yield pd.concat([batch[["id"]].reset_index(drop=True), out], axis=1)

    schema = StructType().add("id", pages.schema[id_col].dataType)
    for name in ("host", "path", "rule", "verdict", "pattern"):
        schema = schema.add(name, StringType())
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    return rows.mapInPandas(judged, schema).withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    return judge_urls(read(spark, data_dir, "pages"))
