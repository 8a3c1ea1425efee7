"""The same product in other shops, found by its name.

Names are compared as sets of words. Names of the same words are one set, so a name that
very many products share is compared once. Two sets that overlap enough share one
of their rarest words: each set is filed under these, and only sets that meet there are
compared. No shop's products are ever joined with all of another's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import rank_in_large_groups
from tillroll.functions.text import fold
from tillroll.operators.listings import EMPTY_NAME

#: Percent of the words in either name that both must have.
OVERLAP = 80


def name_words(name: Column) -> Column:
    """Distinct runs of letters and digits in the folded name, sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(fold(name), F.lit(r"[\p{L}\p{Nd}]+"), 0)))


def similar_sets(sets: DataFrame, overlap: int = OVERLAP) -> DataFrame:
    """Pairs of different word sets that overlap by ``overlap`` percent and have the same numbers.

    ``sets`` has distinct arrays ``words``. Output ``words, other_words, similarity``, each pair in both directions.
    """
    # Any set that overlaps enough with one of n words has one of its n - ceil(n * overlap) + 1 rarest words.
    counted = sets.select("words", F.explode("words").alias("word"))
    seen = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    by_rarity = F.array_sort(F.collect_list(F.struct(F.col("word").rlike(r"\p{Nd}").alias("number"), "n", "word")))
    filed = (counted.join(seen, "word").groupBy("words").agg(by_rarity.alias("r"))
             .select("words", F.array_join(F.filter("words", lambda w: w.rlike(r"\p{Nd}")), " ").alias("numbers"),
                     F.slice("r.word", F.lit(1), F.size("words") - F.ceil(F.size("words") * overlap / 100).cast("int") + 1).alias("rare")))
    left = filed.select("*", F.explode("rare").alias("word"))
    right = left.select("numbers", "word", F.col("words").alias("other_words"), F.col("rare").alias("other_rare"))
    common = F.size(F.array_intersect("words", "other_words"))
    either = F.size("words") + F.size("other_words") - common
    met = left.join(right, ["numbers", "word"]).where(
        (F.col("words") != F.col("other_words"))
        # Sets that share several rare words meet at the first of them only.
        & (F.element_at(F.array_sort(F.array_intersect("rare", "other_rare")), 1) == F.col("word"))
        & (100 * common >= overlap * either))
    return met.select("words", "other_words", (common / either).alias("similarity"))


def with_equal_sets(sets: DataFrame, overlap: int = OVERLAP) -> DataFrame:
    """Pairs of word sets that match, each set with itself included."""
    same = sets.select("words", F.col("words").alias("other_words"), F.lit(1.0).alias("similarity"))
    return similar_sets(sets, overlap).unionByName(same)


def in_known_shops(products: DataFrame) -> DataFrame:
    """Products that have a shop and a name."""
    return products.where((F.col("platform") != "unknown") & (F.col("product_name") != EMPTY_NAME))


def cross_shop_prices(products: DataFrame, overlap: int = OVERLAP) -> DataFrame:
    """Each shop's products with the best match in every other shop, and both prices.

    ``products`` has ``platform``, ``product_name`` and ``unitPrice``. Products of no known shop or without a name are left
    out. A name that a shop lists more than once has its lowest price. The best match has the most similar
    name, then the lowest price, then the first name in order.
    """
    goods = (in_known_shops(products).groupBy("platform", "product_name").agg(F.min("unitPrice").alias("price"))
             .withColumn("words", name_words(F.col("product_name"))).where(F.size("words") > 0).persist())
    offers = goods.groupBy("words", F.col("platform").alias("other_platform")).agg(
        F.min(F.struct("price", "product_name")).alias("offer"))
    sets = goods.select("words").distinct()
    best = (with_equal_sets(sets, overlap).join(offers.withColumnRenamed("words", "other_words"), "other_words").groupBy("words", "other_platform")
            .agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "offer")).alias("best")))
    return goods.join(best, "words").where(F.col("platform") != F.col("other_platform")).select(
        "platform", "product_name", "other_platform", F.col("best.offer.product_name").alias("other_name"), (-F.col("best.unlike")).alias("similarity"),
        "price", F.col("best.offer.price").alias("other_price"), (F.col("best.offer.price") - F.col("price")).alias("difference"))


def assortment_gaps(products: DataFrame, overlap: int = OVERLAP) -> DataFrame:
    """What other shops list and a shop doesn't, under this name or a similar one, ranked within each shop.

    ``products`` has ``platform``, ``product_name``, ``unitPrice`` and ``rating_count``. Names that more shops
    have, then better known ones, come first. A name without letters and digits is matched by itself alone.
    """
    words = name_words(F.col("product_name"))
    names = (in_known_shops(products).groupBy("product_name").agg(
        F.collect_set("platform").alias("shops"), F.max("rating_count").alias("rating_count"),
        F.min("unitPrice").alias("min_price"), F.max("unitPrice").alias("max_price"))
        .withColumn("words", F.when(F.size(words) > 0, words).otherwise(F.array("product_name"))).persist())
    offers = names.select(F.col("words").alias("other_words"), F.explode("shops").alias("shop")).distinct()
    offered = (with_equal_sets(names.select("words").distinct(), overlap).join(offers, "other_words")
               .groupBy("words").agg(F.collect_set("shop").alias("offered")))
    # One value per shop, whatever the number of products.
    every_shop = names.select(F.explode("shops").alias("shop")).agg(F.collect_set("shop")).scalar()
    gaps = names.join(offered, "words").select(
        F.explode(F.array_except(every_shop, "offered")).alias("platform"), "product_name",
        F.size("offered").cast("long").alias("other_platforms"), "rating_count", "min_price", "max_price")
    order = [F.col("other_platforms").desc(), F.col("rating_count").desc(), F.col("product_name")]
    return rank_in_large_groups(gaps, "platform", order).select(
        "platform", "rank", "product_name", "other_platforms", "rating_count", "min_price", "max_price")
