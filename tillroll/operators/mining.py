"""Market-basket mining: baskets, frequent item sets and association rules.

Item sets are counted level by level (Apriori). Each basket is first pruned
to its frequent single items, then every frequent k-set found in a basket is
extended by the basket's larger items only, so each (k+1)-candidate is made
once per basket and only from a frequent prefix. Counting is a grouped count
with map-side partial aggregation, so an item present in a third of all
baskets costs no more shuffle than any other. The number of frequent k-sets is
at most (mean number of k-subsets per basket) / min_support, a bound that does
not grow with the data; the frequent tables are therefore broadcast, and only
after their measured size is checked against ``broadcast_rows``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import ranked_top
from tillroll.functions.text import computed, is_filler, item_key, split_list
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import require_columns, spread

BROADCAST_ROWS = 2_000_000
#: Frequent items that are listed in the plan at most; their number is bounded by basket size and support.
LISTED_ITEMS = 5_000


@dataclass(frozen=True)
class MiningParams:
    """Thresholds of a mining run; defaults are those of the batch export."""

    min_support: float = 0.01
    min_confidence: float = 0.30
    min_lift: float = 1.20
    max_len: int | None = 3


EXPORT_PARAMS = MiningParams(0.01, 0.30, 1.20, 3)
INTERACTIVE_PARAMS = MiningParams(0.02, 0.30, 1.20, 2)


def _maybe_broadcast(df: DataFrame, rows: float, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side only when its counted size is under the limit."""
    return F.broadcast(df) if rows <= limit else df


def basket_items(names: Column, sep: str = "|", keep_filler: bool = False) -> Column:
    """Sorted distinct product keys of one joined name list, blanks and filler dropped."""
    keys = F.transform(split_list(names, sep), lambda x: item_key(x))
    if keep_filler:
        kept = F.filter(keys, lambda k: k != "")
    else:
        kept = F.filter(keys, lambda k: (k != "") & ~is_filler(k))
    return F.array_sort(F.array_distinct(kept))


def baskets(receipts: DataFrame, product_col: str = "productNames", id_col: str = "receiptId",
            sep: str = "|", keep_filler: bool = False) -> DataFrame:
    """One basket per receipt row with a non-empty item set.

    Output ``receiptId, items, size``. Repeated rows count as separate
    baskets. A narrow transformation: no shuffle.
    """
    require_columns(receipts, [product_col], "receipts")
    rid = F.col(id_col) if id_col in receipts.columns else F.lit(None).cast("string")
    items = basket_items(F.col(product_col), sep, keep_filler)
    return (receipts.where(F.col(product_col).isNotNull())
            .select(rid.alias("receiptId"), computed(items).alias("items"))
            .where(F.size("items") > 0)
            .withColumn("size", F.size("items")))


def _k_subsets_extending(prefix: Column, basket: Column) -> Column:
    """All sets ``prefix + [y]`` for basket items ``y`` above the prefix's last item."""
    last = F.element_at(prefix, -1)
    return F.transform(F.filter(basket, lambda y: y > last), lambda y: F.concat(prefix, F.array(y)))


def _pairs(basket: Column) -> Column:
    """All two-item sets of a sorted basket, each once."""
    return F.flatten(F.transform(
        basket,
        lambda x, i: F.transform(F.slice(basket, i + 2, F.greatest(F.size(basket) - i - 1, F.lit(0))),
                                 lambda y: F.array(x, y))))


def few_items(single: DataFrame) -> list[str] | None:
    """The items of a one-column table, or None if there are more than a plan should list."""
    listed = [r[0] for r in single.limit(LISTED_ITEMS + 1).collect()]
    return listed if len(listed) <= LISTED_ITEMS else None


@dataclass
class ItemsetResult:
    """Frequent item sets with the counts needed downstream.

    ``rows`` is a proven upper bound on the number of item-set rows (exact
    for levels that were counted), used to decide broadcasts.
    """

    itemsets: DataFrame
    transactions: int
    rows: float
    item_counts: DataFrame | None = None
    cached: list[DataFrame] = field(default_factory=list)

    def unique_items(self) -> int:
        """Distinct items over all baskets, before support pruning."""
        return 0 if self.item_counts is None else self.item_counts.select("item").distinct().count()

    def release(self) -> None:
        """Drop the cached intermediate tables."""
        for df in self.cached:
            df.unpersist()


def _subset_count(size: Column, k: int) -> Column:
    """C(size, k) as a double."""
    out = F.lit(1.0)
    for j in range(k):
        out = out * (size - j) / (j + 1)
    return out


def mine_itemsets(baskets_df: DataFrame, min_support: float, max_len: int | None = 3,
                  group: str | None = None, checkpoint_levels: bool = False) -> ItemsetResult:
    """Frequent item sets of 1 to ``max_len`` items (unbounded when None).

    Output ``items array<string>, size int, count bigint, support double``
    (plus ``group`` first when given) with ``support = count / N`` compared
    unrounded against ``min_support``. With ``group`` every group (a shop,
    say) is mined on its own: N and all supports are within the group.

    One pass over the baskets counts them and sums C(|b|, k) for k <= 3.
    Since every frequent k-set occurs in at least min_support x N baskets,
    there are at most sum C(|b|, k) / (min_support x N) of them; that bound
    decides whether a level is broadcast, so bounded runs count no level.
    Unbounded runs count each level to know when to stop and checkpoint the
    per-basket candidates between levels to cut the lineage.
    """
    spark = baskets_df.sparkSession
    keys = [group] if group else []
    schema = ", ".join([f"{group} string"] * bool(group)
                       + ["items array<string>", "size int", "count bigint", "support double"])
    items = spread(baskets_df.select(*keys, "items")).persist()
    size = F.size("items").cast("double")
    sums = [F.sum(_subset_count(size, k)).alias(f"_s{k}") for k in (1, 2, 3)]
    cached = [items]
    if group:
        totals = items.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), *sums).persist()
        cached.append(totals)
        row = totals.agg(F.count(F.lit(1)), F.sum("_n"), F.min("_n"), *[F.sum(f"_s{k}") for k in (1, 2, 3)]).first()
        n_groups, n_baskets, n_min, subsets = row[0], row[1] or 0, row[2] or 0, list(row[3:])
    else:
        row = items.agg(F.count(F.lit(1)), *sums).first()
        n_groups, n_baskets, n_min, subsets = 1, row[0], row[0], list(row[1:])
    if n_baskets == 0:
        return ItemsetResult(spark.createDataFrame([], schema), 0, 0.0)

    def bound(k: int) -> float:
        return (subsets[k - 1] or 0.0) / (min_support * n_min) if k <= 3 else float("inf")

    def frequent(counted: DataFrame) -> DataFrame:
        if group:
            counted = counted.join(_maybe_broadcast(totals, n_groups), group)
            n = F.col("_n").cast("double")
        else:
            n = F.lit(float(n_baskets))
        return (counted.where(F.col("count") / n >= F.lit(min_support))
                .withColumn("size", F.size("items")).withColumn("support", F.col("count") / n)
                .select(*keys, "items", "size", "count", "support"))

    item_counts = (items.select(*keys, F.explode("items").alias("item")).groupBy(*keys, "item")
                   .agg(F.count(F.lit(1)).alias("count"))).persist()
    level1 = frequent(item_counts.select(*keys, F.array("item").alias("items"), "count")).persist()
    cached += [item_counts, level1]
    levels, rows = [level1], bound(1)
    if max_len is None or max_len >= 2:
        single = level1.select(*keys, F.element_at("items", 1).alias("item"))
        listed = None if group else few_items(single)
        if listed is not None:
            # There are few frequent items, so each basket is pruned where it is.
            pruned = items.select(F.filter("items", lambda x: x.isin(listed)).alias("basket"))
        else:
            # The regroup is on basket identity and a basket's rows come from
            # one row of one partition, so the partial collect_list collapses
            # each basket before the shuffle.
            keyed = items.select(*keys, F.monotonically_increasing_id().alias("_b"), "items")
            pruned = (keyed.select(*keys, "_b", F.explode("items").alias("item"))
                      .join(_maybe_broadcast(single, bound(1)), [*keys, "item"], "left_semi")
                      .groupBy(*keys, "_b").agg(F.array_sort(F.collect_list("item")).alias("basket")))
        pruned = pruned.where(F.size("basket") >= 2).persist()
        cached.append(pruned)
        candidates = pruned.select(*keys, "basket", F.explode(_pairs(F.col("basket"))).alias("items"))
        k = 2
        while True:
            counted = candidates.groupBy(*keys, "items").agg(F.count(F.lit(1)).alias("count"))
            level = frequent(counted).persist()
            cached.append(level)
            if max_len is None:
                size_k = level.count()
                if size_k == 0:
                    break
            else:
                size_k = bound(k)
            levels.append(level)
            rows += size_k
            if max_len is not None and k >= max_len:
                break
            # Keep, per basket, only its frequent k-sets, then extend them.
            keep = _maybe_broadcast(level.select(*keys, "items"), size_k)
            found = candidates.join(keep, [*keys, "items"], "left_semi")
            if checkpoint_levels:
                checkpoint_dir(spark)
                found = found.checkpoint(eager=True)
            candidates = found.select(
                *keys, "basket",
                F.explode(_k_subsets_extending(F.col("items"), F.col("basket"))).alias("items"))
            if size_k <= BROADCAST_ROWS:
                # A set can't be frequent if it isn't without its first or its second item.
                for part in (F.slice("items", 2, k), F.concat(F.slice("items", 1, 1), F.slice("items", 3, k))):
                    candidates = candidates.withColumn("_part", part).join(
                        F.broadcast(level.select(*keys, F.col("items").alias("_part"))), [*keys, "_part"], "left_semi").drop("_part")
            k += 1
    result = levels[0]
    for lv in levels[1:]:
        result = result.unionByName(lv)
    return ItemsetResult(result, n_baskets, rows, item_counts, cached)


def frequent_itemsets(baskets_df: DataFrame, min_support: float = 0.01,
                      max_len: int | None = 3) -> DataFrame:
    """Frequent item sets as a table ``items, size, count, support``."""
    return mine_itemsets(baskets_df, min_support, max_len,
                         checkpoint_levels=max_len is None).itemsets


def association_rules(itemsets: DataFrame, min_confidence: float = 0.30,
                      min_lift: float = 1.20, itemset_rows: float | None = None,
                      group: str | None = None) -> DataFrame:
    """Every split A -> C of each frequent set of two or more items.

    Sides are found with bit masks 1 .. 2^k - 2 over the sorted set; s(A)
    and s(C) come from two equi-joins on the sorted arrays. Every subset of a
    frequent set is frequent, so both joins always match. Output
    ``antecedents, consequents, antecedent_support, consequent_support,
    support, confidence, lift, leverage, conviction`` (``group`` first when
    given). ``itemset_rows`` is the counted size of ``itemsets``; the support
    lookups are broadcast only when it is under the broadcast limit.
    """
    keys = [group] if group else []
    rows = itemset_rows if itemset_rows is not None else itemsets.count()

    multi = itemsets.where(F.col("size") >= 2)
    masks = F.expr("sequence(1, shiftleft(1, size) - 2)")
    splits = multi.select(*keys, "items", "support", F.explode(masks).alias("_m")).select(
        *keys,
        F.expr("filter(items, (x, i) -> shiftright(_m, i) % 2 = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> shiftright(_m, i) % 2 = 0)").alias("consequents"),
        "support")
    sup = itemsets.select(*keys, "items", "support")
    a = _maybe_broadcast(sup.withColumnsRenamed({"items": "antecedents", "support": "antecedent_support"}), rows)
    c = _maybe_broadcast(sup.withColumnsRenamed({"items": "consequents", "support": "consequent_support"}), rows)
    rules = splits.join(a, [*keys, "antecedents"]).join(c, [*keys, "consequents"])
    rules = rules.withColumn("confidence", F.col("support") / F.col("antecedent_support")).withColumn(
        "lift", F.col("confidence") / F.col("consequent_support"))
    rules = rules.where((F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift))
    return rules.select(
        *keys, "antecedents", "consequents", "antecedent_support", "consequent_support", "support",
        "confidence", "lift",
        (F.col("support") - F.col("antecedent_support") * F.col("consequent_support")).alias("leverage"),
        F.when(F.col("confidence") >= 1.0, F.lit(float("inf")))
        .otherwise((F.lit(1.0) - F.col("consequent_support")) / (F.lit(1.0) - F.col("confidence")))
        .alias("conviction"))


def pair_rules(rules: DataFrame) -> DataFrame:
    """Rules with one item on each side, as ``antecedent, consequent`` strings."""
    return (rules.where((F.size("antecedents") == 1) & (F.size("consequents") == 1))
            .withColumn("antecedent", F.element_at("antecedents", 1))
            .withColumn("consequent", F.element_at("consequents", 1)))


def strategy_tag(lift: Column) -> Column:
    """``strong_bundle`` at lift 3 or more, ``bundle_candidate`` at 2, else ``cross_sell``."""
    return (F.when(lift >= 3, F.lit("strong_bundle")).when(lift >= 2, F.lit("bundle_candidate"))
            .otherwise(F.lit("cross_sell")))


def tagged_pair_rules(rules: DataFrame) -> DataFrame:
    """The rule export: pair rules tagged and ranked by lift, confidence, support."""
    pr = pair_rules(rules).withColumn("strategy_tag", strategy_tag(F.col("lift")))
    order = [F.col("lift").desc(), F.col("confidence").desc(), F.col("support").desc(),
             F.col("antecedent").asc(), F.col("consequent").asc()]
    return ranked_top(pr, order, None).select(
        "rank", "antecedent", "consequent", "support", "confidence", "lift", "strategy_tag")


def _sides_as_text(rules: DataFrame) -> DataFrame:
    return (rules.withColumn("antecedents_str", F.array_join("antecedents", ", "))
            .withColumn("consequents_str", F.array_join("consequents", ", ")))


RULE_TABLE_COLUMNS = ["rank", "antecedents_str", "consequents_str", "support", "confidence", "lift",
                      "leverage", "conviction"]


def rule_table(rules: DataFrame, top: int | None = None) -> DataFrame:
    """Rules with text sides, ranked by lift, confidence, support."""
    order = [F.col("lift").desc(), F.col("confidence").desc(), F.col("support").desc(),
             F.col("antecedents_str").asc(), F.col("consequents_str").asc()]
    return ranked_top(_sides_as_text(rules), order, top).select(*RULE_TABLE_COLUMNS)


def cross_sell(rules: DataFrame, top: int = 10) -> DataFrame:
    """The strongest rules of any size by confidence, then lift and support."""
    order = [F.col("confidence").desc(), F.col("lift").desc(), F.col("support").desc(),
             F.col("antecedents_str").asc(), F.col("consequents_str").asc()]
    return ranked_top(_sides_as_text(rules), order, top).select(*RULE_TABLE_COLUMNS)


SHORTLIST_COLUMNS = ["rank", "antecedent", "consequent", "antecedent_support", "consequent_support",
                     "support", "confidence", "lift"]
def _shortlist_order() -> list[Column]:
    return [F.col("lift").desc(), F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]


def bundles(rules: DataFrame, popular: float = 0.05, top: int = 10) -> DataFrame:
    """Pair rules involving a rarely bought item (either support at most ``popular``)."""
    pr = pair_rules(rules).where(F.least("antecedent_support", "consequent_support") <= popular)
    return ranked_top(pr, _shortlist_order(), top).select(*SHORTLIST_COLUMNS)


def shelf_convenience(rules: DataFrame, popular: float = 0.05, top: int = 10) -> DataFrame:
    """Pair rules between two popular items: place them close together."""
    pr = pair_rules(rules).where((F.col("antecedent_support") >= popular)
                                 & (F.col("consequent_support") >= popular))
    return ranked_top(pr, _shortlist_order(), top).select(*SHORTLIST_COLUMNS)


def shelf_stimulation(rules: DataFrame, popular: float = 0.05, top: int = 10) -> DataFrame:
    """Pair rules failing the popularity test: place them apart."""
    pr = pair_rules(rules).where((F.col("antecedent_support") < popular)
                                 | (F.col("consequent_support") < popular))
    return ranked_top(pr, _shortlist_order(), top).select(*SHORTLIST_COLUMNS)


def item_support(itemsets: DataFrame) -> DataFrame:
    """Support of each frequent single item, ranked."""
    single = itemsets.where(F.col("size") == 1).select(
        F.element_at("items", 1).alias("item"), "count", "support")
    order = [F.col("support").desc(), F.col("item").asc()]
    return ranked_top(single, order, None).select("rank", "item", "count", "support")


def ranked_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent item sets, most supported first."""
    return ranked_top(itemsets, [F.col("support").desc(), F.col("size").asc(), F.col("items").asc()], None)


@dataclass
class BasketAnalysis:
    """Everything one interactive mining run produces."""

    params: MiningParams
    summary: DataFrame
    itemsets: DataFrame
    rules: DataFrame
    rule_table: DataFrame
    item_support: DataFrame
    cross_sell: DataFrame
    bundles: DataFrame
    shelf_convenience: DataFrame
    shelf_stimulation: DataFrame


def analyze(baskets_df: DataFrame, params: MiningParams = INTERACTIVE_PARAMS) -> BasketAnalysis:
    """Mine item sets and rules once and derive every shortlist from them."""
    spark = baskets_df.sparkSession
    mined = mine_itemsets(baskets_df, params.min_support, params.max_len)
    itemsets = mined.itemsets.persist()
    n_sets = itemsets.count()
    rules = association_rules(itemsets, params.min_confidence, params.min_lift, n_sets).persist()
    n_rules = rules.count()
    summary = spark.createDataFrame(
        [(mined.transactions, mined.unique_items(), n_sets, n_rules, float(params.min_support),
          float(params.min_confidence), float(params.min_lift), params.max_len)],
        "transactions bigint, unique_items bigint, frequent_itemsets bigint, rules bigint, "
        "min_support double, min_confidence double, min_lift double, max_len int")
    return BasketAnalysis(params, summary, itemsets, rules, rule_table(rules), item_support(itemsets),
                          cross_sell(rules), bundles(rules), shelf_convenience(rules),
                          shelf_stimulation(rules))
