"""Assortment reports over crawled listings: shop size, price level and brands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import ranked_top
from tillroll.functions.text import PY_WHITESPACE, item_key
from tillroll.sources.tables import require_columns

ASSORTMENT_COLUMNS = ["product_id", "platform", "brand", "sale_price", "category"]
# Display names of the four known shops, by substring of the trimmed lower-cased label, in order.
ASSORTMENT_PLATFORM_NAMES = [("bhx", "BHX"), ("tiki", "Tiki"), ("lotte", "Lotte Mart"), ("winmart", "WinMart")]
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+$", "")


def normalize_assortment(listings: DataFrame) -> DataFrame:
    """Listings of the four known shops with a cleaned brand and a numeric price.

    Rows of other shops, without an id, or with a non-numeric price are
    dropped; zero and negative prices stay.
    """
    require_columns(listings, ASSORTMENT_COLUMNS, "listings")
    p = F.lower(_strip(F.col("platform")))
    shop = None
    for part, name in ASSORTMENT_PLATFORM_NAMES:
        shop = F.when(p.contains(part), F.lit(name)) if shop is None else shop.when(p.contains(part), F.lit(name))
    price_text = _strip(F.col("sale_price"))
    price = F.when(price_text.rlike(DECIMAL), price_text.try_cast("double"))
    out = listings.select(
        "product_id", shop.alias("platform"),
        F.coalesce(F.lower(_strip(F.col("brand"))), F.lit("unknown")).alias("brand"),
        price.alias("price"), "category")
    return out.where(F.col("platform").isNotNull() & F.col("product_id").isNotNull()
                     & (F.col("product_id") != "") & F.col("price").isNotNull())


def assortment_summary(norm: DataFrame) -> DataFrame:
    """Per shop: distinct product ids, mean and exact median price; most products first."""
    agg = norm.groupBy("platform").agg(F.countDistinct("product_id").alias("products"),
                                       F.avg("price").alias("avg_price"), F.median("price").alias("median_price"))
    return ranked_top(agg, [F.col("products").desc(), F.col("platform").asc()], None).select(
        "rank", "platform", "products", "avg_price", "median_price")


def approx_assortment_summary(norm: DataFrame, rsd: float = 0.02, accuracy: int = 10000) -> DataFrame:
    """Per shop with a HyperLogLog distinct count and an approximate median.

    Both are fixed-size sketches merged across tasks, so a shop with billions
    of listings costs the same memory as a small one. ``rsd`` bounds the
    relative standard error of the count; the median's rank error is at most
    1/``accuracy`` of the row count.
    """
    agg = norm.groupBy("platform").agg(
        F.approx_count_distinct("product_id", rsd).alias("products"), F.avg("price").alias("avg_price"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"))
    return agg.orderBy(F.col("products").desc(), F.col("platform").asc())


def top_brands_by_products(norm: DataFrame, top: int = 10) -> DataFrame:
    """The brands with the most distinct listed product ids."""
    counts = norm.groupBy("brand").agg(F.countDistinct("product_id").alias("products"))
    return ranked_top(counts, [F.col("products").desc(), F.col("brand").asc()], top).select("rank", "brand", "products")


def assortment_share(summary: DataFrame) -> DataFrame:
    """Each shop's share of the sum of per-shop distinct product counts."""
    total = F.sum("products").over(Window.partitionBy())
    return summary.select("platform", "products", (F.lit(100.0) * F.col("products") / total).alias("share_pct"))


def listing_vs_sold_price(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Median sold price against the resolved listing price range, per product name."""
    dl = lines.dropDuplicates(["receiptId", "itemIndex"])
    sold = dl.groupBy(item_key(F.col("productName")).alias("product_name")).agg(
        F.count(F.lit(1)).alias("sold_lines"), F.median("unitPrice").alias("median_sold_price"))
    listed = products.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("listed_products"), F.min("unitPrice").alias("min_listed_price"),
        F.max("unitPrice").alias("max_listed_price"))
    joined = sold.join(listed, "product_name")
    return joined.select("product_name", "sold_lines", "median_sold_price", "listed_products", "min_listed_price",
                         "max_listed_price",
                         (F.col("median_sold_price") / F.col("min_listed_price")).alias("ratio"))
