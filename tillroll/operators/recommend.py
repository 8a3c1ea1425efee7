"""'Bought together' recommendations and the sales catalog.

Two tiers: strict recommendations come from mined pair rules; products the
rules miss fall back to raw pair co-occurrence statistics at a much lower
support. The catalog numbers products by popularity and serves search and
detail lookups for whole request tables at once.
"""

from __future__ import annotations

import re
from re import _parser as regex_parser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tillroll.functions.ranking import dense_index, rank_within
from tillroll.functions.text import PY_WHITESPACE, is_filler
from tillroll.operators.mining import BROADCAST_ROWS, _pairs, pair_rules

REC_COLUMNS = ["antecedent", "rank", "product_key", "confidence", "lift", "support", "consequent_support",
               "score", "source"]
MIN_REC_CONFIDENCE = 0.03
MAX_CONSEQUENT_SUPPORT = 0.45
LIFT_CAP = 8.0


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def rec_score(confidence: Column, lift: Column, support: Column, consequent_support: Column,
              support_floor: float | None = 0.01) -> Column:
    """confidence x min(lift, 8) x max(floor, sqrt(support)) x max(0.05, (1 - s(C))^1.5)."""
    root = F.sqrt(support)
    if support_floor is not None:
        root = F.greatest(F.lit(support_floor), root)
    novelty = F.greatest(F.lit(0.05), F.pow(F.lit(1.0) - consequent_support, F.lit(1.5)))
    return confidence * F.least(lift, F.lit(LIFT_CAP)) * root * novelty


def _ranked(df: DataFrame) -> DataFrame:
    order = [F.col("score").desc(), F.col("lift").desc(), F.col("confidence").desc(), F.col("product_key").asc()]
    return df.withColumn("rank", rank_within(["antecedent"], order)).select(*REC_COLUMNS)


def _strict_rows(rules: DataFrame) -> DataFrame:
    """Pair rules that qualify as strict recommendations, before ranking."""
    pr = pair_rules(rules)
    ok = ((F.col("antecedent") != F.col("consequent")) & (F.col("antecedent") != "") & (F.col("consequent") != "")
          & ~is_filler(F.col("antecedent")) & ~is_filler(F.col("consequent"))
          & (F.col("confidence") >= MIN_REC_CONFIDENCE) & (F.col("lift") > 1) & (F.col("support") > 0)
          & (F.col("consequent_support") < MAX_CONSEQUENT_SUPPORT))
    return pr.where(ok).select(
        "antecedent", F.col("consequent").alias("product_key"), "confidence", "lift", "support",
        "consequent_support", "antecedent_support",
        rec_score(F.col("confidence"), F.col("lift"), F.col("support"), F.col("consequent_support")).alias("score"),
        F.lit("association_rule").alias("source"))


def rule_recommendations(rules: DataFrame) -> DataFrame:
    """Strict recommendations from pair rules, ranked per antecedent."""
    return _ranked(_strict_rows(rules).drop("antecedent_support"))


def _score_key(score: Column) -> Column:
    """The score rounded to 12 significant digits, for tie detection."""
    return F.format_string("%.11e", score).cast("double")


def reverse_recommendations(rules: DataFrame) -> DataFrame:
    """Strict rows plus their mirrored C -> A suggestions; best score per pair wins."""
    fwd = _strict_rows(rules)
    rev_conf = F.col("support") / F.col("consequent_support")
    rev = fwd.select(
        F.col("product_key").alias("antecedent"), F.col("antecedent").alias("product_key"),
        rev_conf.alias("confidence"), "lift", "support", F.col("antecedent_support").alias("consequent_support"),
        F.lit("association_rule_reverse").alias("source"))
    rev = rev.where((F.col("confidence") >= MIN_REC_CONFIDENCE) & (F.col("consequent_support") < MAX_CONSEQUENT_SUPPORT))
    rev = rev.withColumn("score", rec_score(F.col("confidence"), F.col("lift"), F.col("support"),
                                            F.col("consequent_support")))
    cols = ["antecedent", "product_key", "confidence", "lift", "support", "consequent_support", "score", "source"]
    both = fwd.select(*cols, F.lit(1).alias("_fwd")).unionByName(rev.select(*cols, F.lit(0).alias("_fwd")))
    best = both.groupBy("antecedent", "product_key").agg(
        F.max_by(F.struct(*cols), F.struct(_score_key(F.col("score")), F.col("_fwd"))).alias("_b"))
    return _ranked(best.select("_b.*"))


#: Distinct products of one receipt whose pairs are all made in one row; larger receipts are dealt out in blocks of this size.
BLOCK_PRODUCTS = 256


def receipt_pairs(bought: DataFrame, large: DataFrame | None = None) -> DataFrame:
    """Every pair of products of one receipt as ``p``, from distinct rows of ``receipt_id`` and ``product_key``.

    ``large`` names receipts with many products and the number of ``blocks`` to deal each of them out in. Each
    pair of blocks is then a row of its own, so that the pairs of one huge receipt are made in many tasks.
    """
    if large is None:
        sets = bought.groupBy("receipt_id").agg(F.array_sort(F.collect_list("product_key")).alias("basket"))
        first = sets.where(F.size("basket") >= 2).select("basket", F.posexplode("basket").alias("i", "a"))
        later = F.slice("basket", F.col("i") + 2, F.size("basket"))
        return first.select("a", F.explode(later).alias("b")).select(F.array("a", "b").alias("p"))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    dealt = (bought.join(large, "receipt_id", "left").withColumn("own", F.pmod(F.xxhash64("product_key"), blocks))
             .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    sets = dealt.groupBy("receipt_id", F.least("own", "met").alias("one"), F.greatest("own", "met").alias("other")).agg(
        F.array_sort(F.collect_list(F.struct("product_key", "own"))).alias("basket"))
    # Two different blocks add only the pairs between them.
    wanted = (F.col("one") == F.col("other")) | (F.col("p")[0]["own"] != F.col("p")[1]["own"])
    return sets.select("one", "other", F.explode(_pairs(F.col("basket"))).alias("p")).where(wanted).select(
        F.array(F.col("p")[0]["product_key"], F.col("p")[1]["product_key"]).alias("p"))


def pair_statistics(lines: DataFrame, min_support: float | None = None, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Co-occurrence statistics of every product pair bought in one receipt.

    Lines are grouped into distinct product sets per receipt id (repeated ids
    merge); N counts every receipt. Deduplicating ``(receipt, product)`` first
    spreads a hot receipt id over many tasks, and its pairs are made between
    blocks of ``block`` products. With ``min_support`` items rarer than the
    threshold are dropped before pairs are formed, which cannot change any
    pair at or above it.
    """
    pairs_in = lines.select("receipt_id", "product_key").distinct().persist()
    sizes = pairs_in.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n"))
    n_receipts, n_large = sizes.agg(F.count(F.lit(1)), F.count(F.when(F.col("n") > block, 1))).first()
    large = sizes.where(F.col("n") > block).select("receipt_id", F.ceil(F.col("n") / block).alias("blocks"))
    n = float(max(n_receipts, 1))
    items = pairs_in.groupBy("product_key").agg(F.count(F.lit(1)).alias("n_item"))
    if min_support is not None:
        items = items.where(F.col("n_item") / F.lit(n) >= min_support)
    items = items.persist()
    n_items = items.count()
    if min_support is not None:
        pairs_in = pairs_in.join(_maybe_broadcast(items.select("product_key"), n_items), "product_key", "left_semi")
    counted = (receipt_pairs(pairs_in, _maybe_broadcast(large, n_large) if n_large else None)
               .groupBy(F.col("p")[0].alias("item_a"), F.col("p")[1].alias("item_b"))
               .agg(F.count(F.lit(1)).alias("pair_count")))
    if min_support is not None:
        counted = counted.where(F.col("pair_count") / F.lit(n) >= min_support)
    a = _maybe_broadcast(items.select(F.col("product_key").alias("item_a"), F.col("n_item").alias("n_a")), n_items)
    b = _maybe_broadcast(items.select(F.col("product_key").alias("item_b"), F.col("n_item").alias("n_b")), n_items)
    st = counted.join(a, "item_a").join(b, "item_b")
    nn = F.lit(n)
    return st.select(
        "item_a", "item_b", "pair_count", (F.col("pair_count") / nn).alias("support"),
        (F.col("n_a") / nn).alias("support_a"), (F.col("n_b") / nn).alias("support_b"),
        ((F.col("pair_count") / nn) / ((F.col("n_a") / nn) * (F.col("n_b") / nn))).alias("lift"),
        (F.col("pair_count") / F.col("n_a")).alias("confidence_ab"),
        (F.col("pair_count") / F.col("n_b")).alias("confidence_ba"))


def fallback_recommendations(stats: DataFrame, min_support: float = 0.0005, min_lift: float = 1.1) -> DataFrame:
    """Recommendations from raw pair statistics, both directions, no support floor."""
    kept = stats.where((F.col("support") >= min_support) & (F.col("lift") >= max(min_lift, 1.0)))
    directions = F.array(
        F.struct(F.col("item_a").alias("antecedent"), F.col("item_b").alias("product_key"),
                 F.col("confidence_ab").alias("confidence"), F.col("support_b").alias("consequent_support")),
        F.struct(F.col("item_b").alias("antecedent"), F.col("item_a").alias("product_key"),
                 F.col("confidence_ba").alias("confidence"), F.col("support_a").alias("consequent_support")))
    rows = kept.select("lift", "support", F.inline(directions))
    rows = rows.where((F.col("confidence") >= MIN_REC_CONFIDENCE) & (F.col("consequent_support") < MAX_CONSEQUENT_SUPPORT))
    rows = rows.withColumn("score", rec_score(F.col("confidence"), F.col("lift"), F.col("support"),
                                              F.col("consequent_support"), support_floor=None))
    return _ranked(rows.withColumn("source", F.lit("association_rule_pair")))


def tiered_recommendations(strict: DataFrame, fallback: DataFrame) -> DataFrame:
    """Strict lists where an antecedent has any; otherwise its fallback list."""
    strict_keys = strict.select("antecedent").distinct()
    return strict.unionByName(fallback.join(strict_keys, "antecedent", "left_anti"))


def product_catalog(lines: DataFrame, order_col: str | None = "_row_order") -> DataFrame:
    """One row per product key with sales totals and a dense id by popularity.

    ``order_col`` is the lines' file order (a sortable column); the first
    line's name and platform are taken in that order, then by position.
    """
    order = F.struct(F.col(order_col), F.col("position")) if order_col and order_col in lines.columns \
        else F.struct(F.col("receipt_id"), F.col("position"))
    agg = lines.groupBy("product_key").agg(
        F.min_by("product_name", order).alias("product_name"),
        F.countDistinct("receipt_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.sum("line_amount").alias("total_revenue"),
        F.min_by("platform", order).alias("platform_example"))
    ordered = dense_index(agg, [F.col("order_count").desc(), F.col("line_count").desc(), F.col("product_key").asc()],
                          name="product_id", start=1)
    return ordered.select("product_id", "product_key", "product_name", "order_count", "line_count",
                          "total_quantity", "avg_unit_price", "total_revenue", "platform_example")


#: Parts of a search pattern that Java reads otherwise than Python: escapes, classes, counts, single braces, special groups.
_PATTERN_PARTS = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\{(?P<low>\d*),(?P<high>\d*)\}|\{\d+\}|[{}]"
                            r"|\(\?(?![:=!]|<[=!]|i\))", re.DOTALL)


def _shared_escape(text: str, letters: str) -> str:
    if text[1].isascii() and text[1].isalnum() and text[1] not in letters:
        raise re.error("not supported in searches")
    return text


def _java_part(part: re.Match) -> str:
    text = part[0]
    if text.startswith("(?") or text[0] == "{" and len(text) > 12:
        raise re.error("not supported in searches")
    if text[0] == "\\":
        return _shared_escape(text, "bdfnrstw123456789")
    if text[0] == "[":
        start = 2 if text[1] == "^" else 1
        return text[:start] + re.sub(r"(?s)\\.|[\[\]&^]", lambda m: _shared_escape(m[0], "dfnrstw") if len(m[0]) > 1 else "\\" + m[0],
                                     text[start:-1]) + "]"
    if part["low"] is not None:
        return f"{{{part['low'] or 0},{part['high']}}}"
    return "\\" + text if text in "{}" else text


def java_pattern(pattern: str) -> str | None:
    """A search pattern as Java's engine must read it to match what Python's ``re`` does.

    Braces that count nothing and brackets within a class stand for themselves. None if the
    pattern does not compile, or uses syntax that only one of the two has.
    """
    try:
        re.compile(pattern)
        return ("(?U)" if "\\" in pattern else "") + _PATTERN_PARTS.sub(_java_part, pattern)
    except (re.error, OverflowError, RecursionError):
        return None


@F.pandas_udf(StringType())
def _java_patterns(patterns: pd.Series) -> pd.Series:
    return patterns.map(java_pattern).astype(object)


def search_patterns(requests: DataFrame) -> DataFrame:
    """Each search request with its normalized pattern ``q``, that as a Java ``regex``, and whether it is valid."""
    q = F.lower(F.regexp_replace(F.coalesce(F.col("query"), F.lit("")), f"^[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+$", ""))
    with_q = requests.select("request_id", q.alias("q"))
    distinct_q = with_q.select("q").distinct().withColumn("regex", _java_patterns(F.col("q")))
    return with_q.join(distinct_q.withColumn("valid", F.col("regex").isNotNull()), "q")


GRAM = 3


def char_grams(text: Column, n: int = GRAM) -> Column:
    """Distinct substrings of ``n`` characters of ``text`` (empty when shorter)."""
    width = F.lit(n)
    return F.when(F.length(text) >= n, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, width)))).otherwise(F.array())


def _texts_in(part, before: str = "") -> list[str]:
    """Texts of which any match of a parsed pattern holds at least one; ``before`` is what stands right before it."""
    run, found = before, []
    for op, value in [*part, (None, None)]:
        if op is regex_parser.LITERAL:
            run += chr(value)
            continue
        found.append([run])
        if op is regex_parser.BRANCH:
            options = [_texts_in(option, run) for option in value[1]]
            found.append([text for option in options for text in option] if all(options) else [])
        elif op is regex_parser.SUBPATTERN:
            found.append(_texts_in(value[-1], run))
        elif op in (regex_parser.MAX_REPEAT, regex_parser.MIN_REPEAT) and value[0] > 0:
            found.append(_texts_in(value[2], run))
        run = ""
    return max(found, key=lambda texts: min(map(len, texts), default=0))


def required_texts(pattern: str) -> list[str] | None:
    """Texts of ``GRAM`` letters or more of which every match of the pattern holds at least one; None if there are none.

    ``sữa|trà (xanh|đen)`` needs one of ``sữa``, ``trà xanh`` and ``trà đen``.
    """
    parsed = regex_parser.parse(pattern)
    texts = [] if parsed.state.flags & re.IGNORECASE else _texts_in(parsed)
    return texts if texts and min(map(len, texts)) >= GRAM else None


@F.pandas_udf(ArrayType(StringType()))
def _required_texts(patterns: pd.Series) -> pd.Series:
    return patterns.map(required_texts).astype(object)


def _indexed_matches(cat: DataFrame, patterns: DataFrame, n_patterns: int) -> DataFrame:
    """Products whose name matches each pattern (q, regex, texts), found through a gram index.

    A name that matches holds one of the pattern's required texts, and with
    it every ``GRAM``-character piece of that text. Each text is joined, on
    its rarest piece in the catalog, to the (piece, product) index, and only
    the candidates are tested. An equi-join on the piece replaces a pattern x
    product loop; a piece held by a large share of products is split by
    adaptive skew handling.
    """
    index = cat.select("product_id", F.explode(char_grams(F.col("_name"))).alias("gram"))
    freq = index.groupBy("gram").agg(F.count(F.lit(1)).alias("_df"))
    texts = patterns.select("q", "regex", "texts", F.explode("texts").alias("text"))
    pieces = texts.select("*", F.explode(char_grams(F.col("text"))).alias("gram"))
    rarest = (pieces.join(freq, "gram", "left").groupBy("q", "regex", "texts", "text")
              .agg(F.min_by("gram", F.struct(F.coalesce("_df", F.lit(0)), F.col("gram"))).alias("gram")))
    candidates = index.join(_maybe_broadcast(rarest, n_patterns), "gram").drop("gram")
    # A name that holds several of the texts is taken at the first of them only.
    first = F.get(F.filter("texts", lambda text: F.contains(F.col("_name"), text)), F.lit(0))
    plain = F.col("text") == F.col("q")
    return (candidates.join(cat, "product_id").where((first == F.col("text")) & (plain | F.expr("_name rlike regex")))
            .drop("regex", "texts", "text"))


def _pattern_matches(cat: DataFrame, patterns: DataFrame, n_patterns: int) -> DataFrame:
    """Products whose name matches each regex pattern, the patterns broadcast.

    These patterns require no text that the index could find, so every
    product is tested against every pattern. The pattern list is broadcast in slices of at most the
    broadcast limit, so a long list never turns into a shuffled cross product.
    """
    slices = max(1, -(-n_patterns // BROADCAST_ROWS))
    if slices == 1:
        return cat.join(F.broadcast(patterns), F.expr("_name rlike regex"))
    tagged = patterns.withColumn("_slice", F.pmod(F.xxhash64("q"), F.lit(slices)))
    out = None
    for i in range(slices):
        part = cat.join(F.broadcast(tagged.where(F.col("_slice") == i).drop("_slice")), F.expr("_name rlike regex"))
        out = part if out is None else out.unionByName(part)
    return out


def search_catalog(catalog: DataFrame, requests: DataFrame, limit: int = 200) -> DataFrame:
    """Up to ``limit`` catalog products per request whose name matches its pattern.

    Each distinct valid pattern is matched once against the catalog: through
    the gram index if its matches must hold some text of ``GRAM`` or more
    characters, else (very short text, classes and wildcards alone) by testing
    every product. The empty pattern takes the first products by id without
    any matching. Results are joined back to the requests on the pattern.
    """
    pats = search_patterns(requests).persist()
    distinct_valid = (pats.where("valid AND q != ''").select("q", "regex").distinct()
                      .withColumn("texts", _required_texts(F.col("q")))).persist()
    n_patterns, n_indexed = distinct_valid.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.array_size("texts")), F.lit(0))).first()
    cat = catalog.select("product_id", "product_key", "product_name",
                         F.lower(F.col("product_name")).alias("_name"))
    matched = _indexed_matches(cat, distinct_valid.where("texts IS NOT NULL"), n_indexed).unionByName(
        _pattern_matches(cat, distinct_valid.where("texts IS NULL").select("q", "regex"), n_patterns).drop("regex"))
    top = matched.withColumn("_r", rank_within(["q"], [F.col("product_id")])).where(F.col("_r") <= limit)
    everything = cat.orderBy("product_id").limit(limit).withColumn("q", F.lit(""))
    hits = top.select("q", "product_id", "product_key", "product_name").unionByName(
        everything.select("q", "product_id", "product_key", "product_name"))
    return (pats.where("valid").select("request_id", "q").join(hits, "q")
            .select("request_id", "product_id", "product_key", "product_name"))


def invalid_searches(requests: DataFrame) -> DataFrame:
    """Requests whose pattern does not compile (reported, and matched to nothing)."""
    return search_patterns(requests).where(~F.col("valid")).select("request_id", F.col("q").alias("pattern"))


def lookup_products(catalog: DataFrame, requests: DataFrame, catalog_rows: int | None = None) -> DataFrame:
    """Resolve detail requests by catalog id, or by exact product key when the id is null."""
    cols = ["product_id", "product_key", "product_name", "order_count", "total_revenue"]
    cat = catalog.select(*cols)
    rows = catalog_rows if catalog_rows is not None else BROADCAST_ROWS + 1
    cat_b = _maybe_broadcast(cat, rows)
    by_id = requests.where(F.col("product_id").isNotNull()).select("request_id", "product_id").join(cat_b, "product_id")
    by_key = (requests.where(F.col("product_id").isNull() & F.col("product_key").isNotNull())
              .select("request_id", "product_key").join(cat_b, "product_key"))
    return by_id.select("request_id", *cols).unionByName(by_key.select("request_id", *cols))


def product_recommendations(catalog: DataFrame, recs: DataFrame, top: int = 10) -> DataFrame:
    """Each catalog product's first ``top`` recommendations with their catalog rows."""
    src = catalog.select("product_id", F.col("product_key").alias("antecedent"))
    dst = catalog.select(F.col("product_id").alias("rec_product_id"), F.col("product_key").alias("rec_product_key"),
                         F.col("product_name").alias("rec_product_name"))
    r = recs.where(F.col("rank") <= top)
    joined = (r.join(src, "antecedent")
              .join(dst, r["product_key"] == dst["rec_product_key"]))
    return joined.select("product_id", "rank", "rec_product_id", "rec_product_key", "rec_product_name", "score",
                         "confidence", "lift", "source")


def recommendation_coverage(catalog: DataFrame, recs: DataFrame) -> DataFrame:
    """Per platform: catalog products, those with any recommendation, those with strict ones."""
    per_ant = recs.groupBy("antecedent").agg(
        F.max(F.when(F.col("source") == "association_rule", 1).otherwise(0)).alias("_strict"))
    joined = catalog.select("product_key", "platform_example").join(
        per_ant.withColumnRenamed("antecedent", "product_key"), "product_key", "left")
    out = joined.groupBy(F.col("platform_example").alias("platform")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count("_strict").alias("with_recs"),
        F.coalesce(F.sum("_strict"), F.lit(0)).cast("long").alias("strict"))
    return out.withColumn("share", F.col("with_recs") / F.col("products"))


def backtest(recs: DataFrame, baskets: DataFrame, top: int = 10) -> DataFrame:
    """Per source of a list: how many basket items it was tried on, and how often it named another one of the basket.

    Each item of each basket of two or more is one trial, of its own list's first ``top`` entries. Items without
    a list count under ``none`` and never hit. A list has ``top`` entries at most, and there are no more lists than
    products frequent enough to have one; they are broadcast only if their number allows it.
    """
    lists = (recs.where(F.col("rank") <= top).groupBy(F.col("antecedent").alias("item"))
             .agg(F.first("source").alias("source"), F.collect_set("product_key").alias("_list"))).persist()
    trials = baskets.where(F.size("items") >= 2).select("items", F.explode("items").alias("item"))
    tried = trials.join(_maybe_broadcast(lists, lists.count()), "item", "left")
    hit = F.coalesce(F.arrays_overlap(F.array_remove("_list", F.col("item")), F.col("items")), F.lit(False))
    out = tried.groupBy(F.coalesce("source", F.lit("none")).alias("source")).agg(
        F.count(F.lit(1)).alias("trials"), F.count(F.when(hit, 1)).alias("hits"))
    return out.withColumn("hit_rate", F.col("hits") / F.col("trials"))
