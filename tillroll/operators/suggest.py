"""Offers for whole baskets, and replacements for products that a shop runs out of.

Both build on what frequent products have in common. How many of these there are, and how many links between
them, follows from the minimum support and the size of baskets, not from the number of receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import rank_within
from tillroll.operators import mining as M
from tillroll.operators.listings import classify
from tillroll.operators.receipts import py_trim
from tillroll.operators.recommend import BLOCK_PRODUCTS, MAX_CONSEQUENT_SUPPORT, receipt_pairs, rec_score

SUGGESTION_PARAMS = M.MiningParams(0.0005, 0.03, 1.1, 3)
MIN_LINK_SUPPORT = 0.0005
MIN_LINK_LIFT = 1.1
#: Scores that agree to so many decimals are tied.
DECIMALS = 12


def basket_suggestions(lines: DataFrame, params: M.MiningParams = SUGGESTION_PARAMS, top: int = 10) -> DataFrame:
    """The ``top`` products to offer with each receipt, and the products in it that speak for them.

    ``lines`` has ``receipt_id`` and ``product_key``; repeated lines and their order don't matter. A rule applies to a
    receipt that holds its whole left side of one or two products and not its right side of one. A product's
    score is that of its best rule. Receipts to which no rule applies have no row.
    """
    sets = lines.groupBy("receipt_id").agg(F.array_sort(F.collect_set("product_key")).alias("items")).persist()
    mined = M.mine_itemsets(sets, params.min_support, params.max_len)
    itemsets = mined.itemsets.persist()
    rules = M.association_rules(itemsets, params.min_confidence, params.min_lift, mined.rows).where(
        (F.size("consequents") == 1) & (F.col("consequent_support") < MAX_CONSEQUENT_SUPPORT))
    score = rec_score(F.col("confidence"), F.col("lift"), F.col("support"), F.col("consequent_support"), support_floor=None)
    offer = F.struct((-F.round(score, DECIMALS)).alias("order"), F.element_at("consequents", 1).alias("product_key"), score.alias("score"))
    offers = rules.groupBy("antecedents").agg(F.array_sort(F.collect_list(offer)).alias("offers"))

    # Rules are about frequent products only, so others leave the baskets before left sides are formed.
    frequent = M.few_items(itemsets.where(F.col("size") == 1).select(F.element_at("items", 1)))
    basket = F.col("items") if frequent is None else F.filter("items", lambda x: x.isin(frequent))
    baskets = sets.select("receipt_id", basket.alias("basket"))
    firsts = baskets.select("receipt_id", "basket", F.posexplode("basket").alias("i", "first"))
    later = F.slice("basket", F.col("i") + 2, F.size("basket"))
    held = firsts.select("receipt_id", "basket", F.explode(F.concat(
        F.array(F.array("first")), F.transform(later, lambda second: F.array(F.col("first"), second)))).alias("antecedents"))
    # A product among a receipt's best is also among the best of its own best rule's left side.
    best = F.slice(F.filter("offers", lambda o: ~F.array_contains("basket", o["product_key"])), 1, top)
    found = (held.join(M._maybe_broadcast(offers, mined.rows), "antecedents").select("receipt_id", "antecedents", F.inline(best))
             .groupBy("receipt_id", "product_key").agg(F.max(F.struct("score", "antecedents")).alias("rule")))
    order = [F.round("rule.score", DECIMALS).desc(), F.col("product_key")]
    return found.withColumn("rank", rank_within(["receipt_id"], order)).where(F.col("rank") <= top).select(
        "receipt_id", "rank", "product_key", "rule.score", F.col("rule.antecedents").alias("because"))


def shop_links(lines: DataFrame, min_support: float = MIN_LINK_SUPPORT, min_lift: float = MIN_LINK_LIFT,
               block: int = BLOCK_PRODUCTS) -> tuple[DataFrame, DataFrame]:
    """Products often bought together within each shop, and the share of its receipts that each frequent product is on.

    Returns ``platform, item_a, item_b, weight`` with ``item_a < item_b`` and the logarithm of the lift as
    weight, and ``platform, product_key, support``.
    """
    bought = lines.select(F.lower(py_trim(F.col("platform"))).alias("platform"), "receipt_id", "product_key").distinct().persist()
    sizes = bought.groupBy("platform", "receipt_id").agg(F.count(F.lit(1)).alias("n"))
    shops = sizes.groupBy("platform").agg(F.count(F.lit(1)).cast("double").alias("receipts"))
    items = (bought.groupBy("platform", "product_key").agg(F.count(F.lit(1)).alias("n")).join(shops, "platform")
             .select("platform", "product_key", "receipts", (F.col("n") / F.col("receipts")).alias("support"))
             .where(F.col("support") >= min_support).persist())
    # With the shop in both keys, receipts and products of different shops never meet.
    receipt = F.struct("platform", "receipt_id").alias("receipt_id")
    frequent = bought.join(items, ["platform", "product_key"], "left_semi").select(
        receipt, F.struct("platform", "product_key").alias("product_key"))
    large = sizes.where(F.col("n") > block).select(receipt, F.ceil(F.col("n") / block).alias("blocks"))
    pairs = (receipt_pairs(frequent, None if large.isEmpty() else large)
             .groupBy(F.col("p")[0]["platform"].alias("platform"), F.col("p")[0]["product_key"].alias("item_a"),
                      F.col("p")[1]["product_key"].alias("item_b")).agg(F.count(F.lit(1)).alias("n")))
    a = items.select("platform", F.col("product_key").alias("item_a"), "receipts", F.col("support").alias("support_a"))
    b = items.select("platform", F.col("product_key").alias("item_b"), F.col("support").alias("support_b"))
    support = F.col("n") / F.col("receipts")
    lift = support / (F.col("support_a") * F.col("support_b"))
    links = (pairs.join(a, ["platform", "item_a"]).where(support >= min_support).join(b, ["platform", "item_b"])
             .where(lift >= min_lift).select("platform", "item_a", "item_b", F.log(lift).alias("weight")))
    return links, items.select("platform", "product_key", "support")


def substitute_products(lines: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` replacements for each product of a shop: of its category, and bought with the same others, but not with it.

    ``lines`` has ``platform``, ``receipt_id`` and ``product_key``. Similarity is the cosine of two products' link
    weights, the same in both directions. Products on 45 percent of a shop's receipts or more replace none.
    """
    links, items = shop_links(lines)
    links = links.persist()
    both = links.select("platform", "weight", F.inline(F.array(
        F.struct(F.col("item_a").alias("product_key"), F.col("item_b").alias("other")),
        F.struct(F.col("item_b").alias("product_key"), F.col("item_a").alias("other")))))
    both = both.withColumn("category", classify(F.col("product_key"), F.lit(""))).persist()
    lengths = both.groupBy("platform", "product_key").agg(F.sum(F.col("weight") * F.col("weight")).alias("square"))
    one = both.select("platform", "category", "other", F.col("product_key").alias("item_a"), F.col("weight").alias("weight_a"))
    two = both.select("platform", "category", "other", F.col("product_key").alias("item_b"), F.col("weight").alias("weight_b"))
    shared = (one.join(two, ["platform", "category", "other"]).where(F.col("item_a") < F.col("item_b"))
              .groupBy("platform", "category", "item_a", "item_b").agg(F.sum(F.col("weight_a") * F.col("weight_b")).alias("common"))
              .join(links, ["platform", "item_a", "item_b"], "left_anti"))
    alike = (shared.join(lengths.withColumnsRenamed({"product_key": "item_a", "square": "square_a"}), ["platform", "item_a"])
             .join(lengths.withColumnsRenamed({"product_key": "item_b", "square": "square_b"}), ["platform", "item_b"])
             .withColumn("similarity", F.col("common") / F.sqrt(F.col("square_a") * F.col("square_b"))))
    either = alike.select("platform", "category", "similarity", F.inline(F.array(
        F.struct(F.col("item_a").alias("product_key"), F.col("item_b").alias("substitute")),
        F.struct(F.col("item_b").alias("product_key"), F.col("item_a").alias("substitute")))))
    usable = items.where(F.col("support") < MAX_CONSEQUENT_SUPPORT).select("platform", F.col("product_key").alias("substitute"))
    order = [F.round("similarity", DECIMALS).desc(), F.col("substitute")]
    return (either.join(usable, ["platform", "substitute"], "left_semi")
            .withColumn("rank", rank_within(["platform", "product_key"], order)).where(F.col("rank") <= top)
            .select("platform", "product_key", "rank", "substitute", "category", "similarity"))
