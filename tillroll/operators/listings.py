"""Listing cleanup and product resolution.

Crawled listings are cleaned column by column, filtered to sellable
groceries, keyed by shop and base product id, and merged into one product
per key with a voted name and brand, a category, a repaired and capped price
and the union of related product names. Every step is a projection, a filter
or a grouped aggregation with partial aggregation; nothing gathers a key's
rows in a window.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean_text, fold, item_key, label, once, parse_whole, tokens

MASTER_COLUMNS = ["product_id", "product_name", "brand", "category", "original_price", "sale_price",
                  "rating_count", "frequently_bought", "shop_type", "discount_percent", "platform",
                  "thumbnail_url", "source_platform", "product_url", "crawl_timestamp"]
ORDER = "_row_order"
EMPTY_NAME = "san pham"

# Appliance markers: a token of the folded name, a substring of it, or a
# substring of the folded category.
APPLIANCE_NAME_TOKENS = ["may"]
APPLIANCE_NAME_PARTS = ["machine"]
APPLIANCE_CATEGORY_PARTS = ["dien gia dung", "do dien", "dien may"]

# Grocery categories, first match wins: (category, name substrings, name tokens).
CATEGORY_RULES = [
    ("Rau", ["ca rot", "ca chua", "bap cai"], ["rau", "hanh", "toi"]),
    ("Thit", ["hai san"], ["thit", "ga", "bo", "heo"]),
    ("DoUong", ["nuoc", "tra", "sua", "sting", "pepsi", "fanta", "coca", "soda", "bia"], []),
]
DRINK_CATEGORY_PART = "fmcg"

# Price caps: above HARD_CAP a price becomes HARD_CAP_PRICE; above TENFOLD_CAP
# it is divided by ten; sprays above SPRAY_CAP are divided by ten again; the
# result is at least PRICE_FLOOR.
HARD_CAP = 1_000_000
HARD_CAP_PRICE = 100_000
TENFOLD_CAP = 250_000
SPRAY_CAP = 180_000
SPRAY_PARTS = ["binh xit", "xit con trung", "xit muoi", "vape", "ars jet"]
PRICE_FLOOR = 1_000

# Sold-by-weight rules on the folded name, in order.
PACK_PARTS = ["hop", "goi", "chai", "lon", "thung", "bich", "tuyp", "combo", "set", "vi", "pack", "can", "tui"]
WEIGHT_PARTS = ["(kg)", " kg", "kilogram"]
FRESH_MEAT_PARTS = ["thit", "bo", "heo", "ga", "hai san", "tom", "muc", "ca "]


def _contains_any(c: Column, parts: list[str]) -> Column:
    out = F.lit(False)
    for p in parts:
        out = out | c.contains(p)
    return out


def clean_master(listings: DataFrame) -> DataFrame:
    """Every listing column cleaned to its type and default; rows without an id dropped.

    Missing columns take their defaults. Repeated rows stay. A file-order
    column ``_row_order`` is carried through when present.
    """
    def col(name: str) -> Column:
        return F.col(name).cast("string") if name in listings.columns else F.lit(None).cast("string")

    out = listings.select(
        clean_text(col("product_id")).alias("product_id"),
        clean_text(col("product_name"), lower=True, default=EMPTY_NAME).alias("product_name"),
        label(col("brand")).alias("brand"),
        clean_text(col("category")).alias("category"),
        parse_whole(col("original_price")).alias("original_price"),
        parse_whole(col("sale_price")).alias("sale_price"),
        parse_whole(col("rating_count")).alias("rating_count"),
        clean_text(col("frequently_bought"), lower=True).alias("frequently_bought"),
        clean_text(col("shop_type")).alias("shop_type"),
        clean_text(col("discount_percent")).alias("discount_percent"),
        label(col("platform")).alias("platform"),
        clean_text(col("thumbnail_url")).alias("thumbnail_url"),
        label(col("source_platform")).alias("source_platform"),
        clean_text(col("product_url")).alias("product_url"),
        clean_text(col("crawl_timestamp")).alias("crawl_timestamp"),
        *([F.col(ORDER)] if ORDER in listings.columns else []))
    return out.where(F.col("product_id") != "")


def is_appliance(name: Column, category: Column) -> Column:
    def by_name(folded: Column) -> Column:
        by_token = F.arrays_overlap(tokens(folded), F.array(*[F.lit(t) for t in APPLIANCE_NAME_TOKENS]))
        return by_token | _contains_any(folded, APPLIANCE_NAME_PARTS)

    return once(fold(name), by_name) | once(fold(category), lambda folded: _contains_any(folded, APPLIANCE_CATEGORY_PARTS))


def sellable_listings(clean: DataFrame) -> DataFrame:
    """Cleaned listings with a positive price that are not appliances."""
    return clean.where((F.col("sale_price") > 0)
                       & ~F.coalesce(is_appliance(F.col("product_name"), F.col("category")), F.lit(False)))


def platform_key(platform: Column, source_platform: Column, shop_type: Column) -> Column:
    """First non-empty folded shop label; anything with 'winmart' is 'winmart'."""
    first = F.coalesce(*[F.nullif(fold(c), F.lit("")) for c in (platform, source_platform, shop_type)],
                       F.lit("unknown"))
    return once(first, lambda shop: F.when(shop.contains("winmart"), F.lit("winmart")).otherwise(shop))


def key_listings(clean: DataFrame) -> DataFrame:
    """Add ``platform_key``, ``base_id`` and ``product_key`` (``platform::base``)."""
    pid = F.col("product_id")
    base = F.when(pid != "", F.regexp_replace(pid, "_v[0-9]+$", "")).otherwise(fold(F.col("product_name")))
    return (clean.withColumn("platform_key", platform_key(F.col("platform"), F.col("source_platform"),
                                                          F.col("shop_type")))
            .withColumn("base_id", base)
            .withColumn("product_key", F.concat_ws("::", F.col("platform_key"), F.col("base_id"))))


def _order_col(df: DataFrame) -> Column:
    return F.col(ORDER) if ORDER in df.columns else F.struct(F.lit(0))


def _votes(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Most frequent value of each field per key; ties to the longest, then the first seen.

    All fields are voted in one pass: rows are stacked as (key, field, value),
    counted per value, and the winner per key and field is picked with
    ``min_by``; both steps are partial aggregations.
    """
    stacked = df.select("product_key", _order_col(df).alias("o"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), value.alias("v")) for name, value in fields.items()])))
    counted = stacked.groupBy("product_key", "field", "v").agg(F.count(F.lit(1)).alias("n"), F.min("o").alias("first"))
    rank = F.struct((-F.col("n")).alias("n"), (-F.length("v")).alias("l"), F.col("first").alias("f"))
    return counted.groupBy("product_key").agg(*[
        F.min_by(F.col("v"), F.when(F.col("field") == name, rank)).alias(name) for name in fields])


def merge_variants(keyed: DataFrame) -> DataFrame:
    """One row per product key: voted name and brand, max rating, first category, related names."""
    name_key = F.coalesce(F.nullif(item_key(F.col("product_name")), F.lit("")), F.lit(EMPTY_NAME))
    brand_key = F.coalesce(F.nullif(item_key(F.col("brand")), F.lit("")), F.lit(EMPTY_NAME))
    base = keyed.groupBy("product_key").agg(
        F.first("platform_key").alias("platform_key"),
        F.greatest(F.max("rating_count"), F.lit(1)).cast("long").alias("rating_count"),
        F.min_by("category", _order_col(keyed)).alias("raw_category"),
        F.count(F.lit(1)).alias("variant_rows"))
    related = (keyed.select("product_key", F.explode(F.split(F.col("frequently_bought"), ",")).alias("r"))
               .select("product_key", item_key(F.col("r")).alias("r")).where(F.col("r") != "")
               .groupBy("product_key").agg(F.array_sort(F.collect_set("r")).alias("frequently_bought")))
    out = (base.join(_votes(keyed, {"product_name": name_key, "brand": brand_key}), "product_key")
           .join(related, "product_key", "left"))
    return out.select("product_key", "platform_key", "product_name", "brand", "rating_count", "raw_category",
                      F.coalesce("frequently_bought", F.array().cast("array<string>")).alias("frequently_bought"),
                      "variant_rows")


def classify(name: Column, raw_category: Column) -> Column:
    """Grocery category of a product from its name and raw category."""
    def first_match(folded: Column) -> Column:
        expr = F
        for category, parts, words in CATEGORY_RULES:
            cond = _contains_any(folded, parts)
            if words:
                cond = cond | F.arrays_overlap(tokens(folded), F.array(*[F.lit(t) for t in words]))
            if category == "DoUong":
                cond = cond | fold(raw_category).contains(DRINK_CATEGORY_PART)
            expr = expr.when(cond, F.lit(category))
        return expr.otherwise(F.lit("Khac"))

    return once(fold(name), first_match)


def robust_prices(keyed: DataFrame, keyed_have_prices: bool = True) -> DataFrame:
    """Per key: repair tenfold outliers among the variant prices, then take the median.

    If a key has at least two prices with 8 <= max/min <= 12, every price at
    least 7 x min becomes round(price / 10). The price is the exact median,
    rounded half to even; 0 without prices. Sellable listings always carry a
    positive price; pass ``keyed_have_prices=False`` for other inputs so keys
    without any price are kept with price 0.
    """
    prices = keyed.where(F.col("sale_price") > 0).select("product_key", F.col("sale_price").alias("p"))
    bounds = prices.groupBy("product_key").agg(F.count(F.lit(1)).alias("price_count"), F.min("p").alias("lo"),
                                               F.max("p").alias("hi"))
    ratio = F.col("hi") / F.col("lo")
    scaled = (F.col("price_count") >= 2) & (ratio >= 8) & (ratio <= 12)
    repaired = prices.join(bounds, "product_key").select(
        "product_key", F.when(scaled & (F.col("p") >= F.col("lo") * 7), F.bround(F.col("p") / 10, 0))
        .otherwise(F.col("p").cast("double")).alias("p"))
    med = repaired.groupBy("product_key").agg(F.median("p").alias("m"))
    out = bounds.select("product_key", "price_count").join(med, "product_key")
    if not keyed_have_prices:
        out = keyed.select("product_key").distinct().join(out, "product_key", "left")
    return out.select("product_key", F.coalesce("price_count", F.lit(0)).cast("long").alias("price_count"),
                      F.coalesce(F.bround("m", 0), F.lit(0.0)).cast("long").alias("robust_price"))


def cap_price(price: Column, name: Column) -> Column:
    """Cap an implausible price; sprays get an extra tenfold cut."""
    p = price.cast("long")
    tenfold = F.when(p > TENFOLD_CAP, F.bround(p / 10, 0).cast("long")).otherwise(p)
    spray = _contains_any(fold(name), SPRAY_PARTS)
    cut = F.when((tenfold > SPRAY_CAP) & spray, F.bround(tenfold / 10, 0).cast("long")).otherwise(tenfold)
    return (F.when(p <= 0, F.lit(0).cast("long")).when(p > HARD_CAP, F.lit(HARD_CAP_PRICE).cast("long"))
            .otherwise(F.greatest(cut, F.lit(PRICE_FLOOR).cast("long"))))


def sold_by_weight(name: Column, category: Column) -> Column:
    """True when a product is sold by weight rather than by pack."""
    folded = fold(name)
    return (F.when(_contains_any(folded, PACK_PARTS), F.lit(False))
            .when(_contains_any(folded, WEIGHT_PARTS), F.lit(True))
            .when(category == "Rau", F.lit(True))
            .when((category == "Thit") & _contains_any(folded, FRESH_MEAT_PARTS), F.lit(True))
            .otherwise(F.lit(False)))


#: What products are made of; other columns of a cleaned listing are not computed for them.
LISTING_COLUMNS = ["product_id", "product_name", "brand", "category", "sale_price", "rating_count", "frequently_bought", "shop_type",
                   "platform", "source_platform", ORDER]
PRODUCT_COLUMNS = ["product_id", "product_name", "brand", "unitPrice", "rating_count", "category", "platform",
                   "frequently_bought"]


def build_products(clean: DataFrame) -> DataFrame:
    """Cleaned listings resolved into one sellable product per shop and base id.

    The keyed listings are kept (memory, spilling to disk), as the variant
    votes, related names, prices and per-key totals all read them. Each
    combines rows by key before it shuffles, so a product listed very often
    costs no more than any other. A lost block is recomputed from its lineage.
    """
    # Each text is cleaned once, before the filters that read it.
    listed = clean.select(F.inline(F.array(F.struct(*[c for c in LISTING_COLUMNS if c in clean.columns]))))
    keyed = key_listings(sellable_listings(listed)).drop("product_id", "base_id", "shop_type", "platform", "source_platform").persist(
        StorageLevel.MEMORY_AND_DISK)
    merged = merge_variants(keyed)
    prices = robust_prices(keyed)
    out = merged.join(prices, "product_key")
    out = (out.withColumn("category", classify(F.col("product_name"), F.col("raw_category")))
           .withColumn("unitPrice", cap_price(F.col("robust_price"), F.col("product_name"))))
    # A price above 0 stays above 0 when it is capped.
    return out.where(F.col("robust_price") > 0).select(
        F.col("product_key").alias("product_id"), "product_name", "brand", "unitPrice", "rating_count", "category",
        F.col("platform_key").alias("platform"), "frequently_bought")
